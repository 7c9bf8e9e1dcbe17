-- uses: pois
WITH RECURSIVE poi_keys AS (
    SELECT id, condition, key FROM (
        SELECT id, condition, unnest(list_distinct([tag.key FOR tag IN tags])) AS key FROM pois
    ) QUALIFY count(*) OVER (PARTITION BY condition, key) >= 20
), key_sets AS (
    SELECT id, condition, []::VARCHAR[] AS keys FROM pois
    UNION ALL
    SELECT id, condition, list_append(keys, key) FROM key_sets JOIN poi_keys USING (id, condition)
    WHERE len(keys) = 0 OR len(keys) < 4 AND key > keys[-1]
), supports AS (
    SELECT condition, keys, count(*) AS support FROM key_sets GROUP BY ALL
)
SELECT whole.condition, array_to_string(given.keys, '|') AS given_keys, suggested_key, whole.support,
    whole.support / given.support AS confidence, confidence / (suggested.support / everything.support) AS lift
FROM (SELECT *, unnest(keys) AS suggested_key FROM supports WHERE len(keys) > 1) AS whole
JOIN supports AS given
    ON given.condition = whole.condition AND given.keys = [key FOR key IN whole.keys IF key <> suggested_key]
JOIN supports AS suggested ON suggested.condition = whole.condition AND suggested.keys = [suggested_key]
JOIN supports AS everything ON everything.condition = whole.condition AND len(everything.keys) = 0
WHERE whole.support >= 20 AND whole.support >= 0.02 * everything.support AND confidence >= 0.5
