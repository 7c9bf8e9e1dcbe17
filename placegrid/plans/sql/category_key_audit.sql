-- uses: pois, categories
WITH decided AS (
    SELECT id, condition, arg_min(coalesce(tag.key, ''), tag_no) AS tag_key, count(DISTINCT tag.value) > 1 AS ambiguous
    FROM (SELECT *, unnest(tags) AS tag, generate_subscripts(tags, 1) AS tag_no FROM pois)
    WHERE tag.value IN (SELECT * FROM categories) GROUP BY ALL
)
SELECT condition, tag_key, count(*) AS pois, count(*) FILTER (ambiguous) AS ambiguous_pois,
    count(*) / sum(count(*)) OVER (PARTITION BY condition) AS share
FROM decided GROUP BY condition, tag_key
