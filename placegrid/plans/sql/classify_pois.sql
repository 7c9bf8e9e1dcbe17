-- uses: labelled_rows
SELECT id, condition FROM labelled_rows WHERE in_snapshot
