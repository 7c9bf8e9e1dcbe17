-- uses: located_rows
SELECT * FROM located_rows WHERE in_snapshot
