-- uses: store_pois, border_edges, prepare_borders, categories
WITH ring_areas AS (
    SELECT shape_id AS geonameid, part_no, ring_no,
        abs(sum(radians(x2 - x1) * (sin(radians(y1)) + sin(radians(y2))))) / 2 * pow(6371.0088, 2) AS area
    FROM border_edges WHERE layer = 'country' GROUP BY ALL
), areas AS (
    SELECT geonameid, sum(CASE WHEN ring_no = 0 THEN area ELSE -area END) AS area_km2 FROM ring_areas GROUP BY ALL
)
SELECT geonameid, condition, borders.country, count(id) AS pois, area_km2,
    CASE WHEN area_km2 > 0 THEN 1000 * count(id) / area_km2 END AS per_1000_km2,
    CASE WHEN population > 0 THEN 100000 * count(id) / population END AS per_100k_people
FROM (SELECT *, unnest((SELECT list(condition) FROM categories)) AS condition FROM prepare_borders) AS borders
JOIN areas USING (geonameid) JOIN country_info USING (geonameid) LEFT JOIN store_pois USING (geonameid, condition)
GROUP BY geonameid, condition, borders.country, area_km2, population
