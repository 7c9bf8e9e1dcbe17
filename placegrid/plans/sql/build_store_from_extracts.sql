-- uses: spot_countries, categories
WITH newest AS (
    SELECT * FROM extract_nodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC, extract_name) = 1
)
SELECT id, version, latitude, longitude, country, arg_min(condition, tag_no) AS condition
FROM (SELECT *, unnest(tags) AS tag, generate_subscripts(tags, 1) AS tag_no FROM newest)
JOIN categories ON tag.value = encode(condition) JOIN spot_countries USING (latitude, longitude)
GROUP BY ALL
