-- uses: located_rows
WITH versions AS (
    SELECT DISTINCT id, version, timestamp, country, condition,
        CASE WHEN visible THEN country || '/' || condition END AS state
    FROM located_rows
    QUALIFY in_snapshot OR coalesce(version > max(version) FILTER (in_snapshot) OVER (PARTITION BY id), true)
), turns AS (
    SELECT * FROM versions QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY version)
)
SELECT id, version AS from_version, country, condition, timestamp AS valid_from_ms,
    lead(timestamp) OVER (PARTITION BY id ORDER BY version) AS valid_to_ms
FROM turns QUALIFY state IS NOT NULL
