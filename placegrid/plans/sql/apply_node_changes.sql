-- uses: winning_rows
SELECT id, version, timestamp AS edited_ms, tag_count,
    CASE WHEN valid THEN latitude END AS latitude, CASE WHEN valid THEN longitude END AS longitude
FROM winning_rows
