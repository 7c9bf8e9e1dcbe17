-- uses: pois, border_edges, prepare_borders
WITH centred AS (
    SELECT id, geonameid, country, 111195 * cos(radians(latitude)) AS east_m,
        (x1 - longitude) * east_m AS x, (y1 - latitude) * 111195 AS y,
        (x2 - x1) * east_m AS dx, (y2 - y1) * 111195 AS dy
    FROM border_edges JOIN prepare_borders ON layer = 'country' AND shape_id = geonameid
    JOIN pois ON latitude BETWEEN least(y1, y2) - 0.05 AND greatest(y1, y2) + 0.05
), projected AS (
    SELECT *, least(1, greatest(0, -(x * dx + y * dy) / nullif(dx * dx + dy * dy, 0))) AS along FROM centred
)
SELECT id, geonameid AS border_id, country AS border_name,
    min(sqrt(pow(x + along * dx, 2) + pow(y + along * dy, 2))) AS distance_m
FROM projected GROUP BY ALL
