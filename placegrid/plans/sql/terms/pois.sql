-- uses: labelled_rows
SELECT DISTINCT ON (id) id, latitude, longitude, condition, tags,
    nullif(regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g'), '') AS name
FROM labelled_rows WHERE in_snapshot AND valid AND condition IS NOT NULL
