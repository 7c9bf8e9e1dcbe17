-- uses: located_rows
SELECT * FROM located_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, in_snapshot DESC) = 1 AND visible
