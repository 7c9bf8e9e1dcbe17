WITH triples AS (
    SELECT DISTINCT id, tag.key AS tag_key, tag.value AS tag_value FROM (SELECT id, unnest(tags) AS tag FROM nodes)
    WHERE tag.key IS NOT NULL AND tag.value IS NOT NULL
), keys AS (
    SELECT tag_key, count(DISTINCT id) AS key_nodes, count(DISTINCT tag_value) AS key_values FROM triples GROUP BY ALL
)
SELECT tag_key, tag_value,
    row_number() OVER (PARTITION BY tag_key ORDER BY value_nodes DESC, tag_value)::INT AS value_rank,
    value_nodes, key_nodes, key_values
FROM (SELECT tag_key, tag_value, count(*) AS value_nodes FROM triples GROUP BY ALL) JOIN keys USING (tag_key)
QUALIFY value_rank <= 10
