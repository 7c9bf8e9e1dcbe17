-- uses: labelled_rows
SELECT id, latitude, longitude, condition, name FROM labelled_rows WHERE in_snapshot AND valid AND condition IS NOT NULL
