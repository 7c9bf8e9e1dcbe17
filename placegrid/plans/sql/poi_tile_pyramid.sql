-- uses: store_pois
WITH zoomed AS (
    SELECT *, unnest(range(4, 19))::INT AS zoom, radians(least(greatest(latitude, -85.0511), 85.0511)) AS angle
    FROM store_pois
)
SELECT zoom, least(floor((longitude + 180) / 360 * 2 ** zoom), 2 ** zoom - 1)::INT AS tile_x,
    floor((1 - ln(tan(angle) + 1 / cos(angle)) / pi()) / 2 * 2 ** zoom)::INT AS tile_y,
    condition, count(*) AS pois, avg(latitude) AS center_lat, avg(longitude) AS center_lon
FROM zoomed GROUP BY ALL
