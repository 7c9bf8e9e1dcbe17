-- uses: unique_nodes
SELECT uid, count(*) AS node_count, count(DISTINCT changeset) AS changesets,
    count(*) FILTER (country IS NOT NULL AND condition IS NOT NULL) AS pois, count(DISTINCT country)::INT AS countries,
    first(country ORDER BY in_country DESC, country) AS main_country,
    min(timestamp) AS first_edit_ms, max(timestamp) AS last_edit_ms
FROM (SELECT *, count(country) OVER (PARTITION BY uid, country) AS in_country FROM unique_nodes)
WHERE uid IS NOT NULL GROUP BY uid
