-- uses: holders
SELECT geonameid, lower(country) AS country, count(id) AS node_rows
FROM country_shapes JOIN country_info USING (geonameid)
LEFT JOIN (holders JOIN nodes USING (latitude, longitude)) ON layer = 'country' AND shape_id = geonameid
GROUP BY ALL
