-- uses: located_rows
SELECT epoch_ms(timestamp)::DATE AS edit_day, coalesce(country, '-') AS country, count(*) AS edits,
    count(*) FILTER (NOT visible) AS deletes, count(condition) FILTER (visible) AS poi_edits,
    count(*) FILTER (epoch_us(published_at) - timestamp * 1000 > 48 * 3600e6) AS late_edits
FROM (SELECT DISTINCT ON (id, version) * FROM located_rows WHERE NOT in_snapshot) GROUP BY ALL
