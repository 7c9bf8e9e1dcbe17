-- uses: positions, pois
SELECT position_id, b.id AS poi_id,
    2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) AS distance_m
FROM positions AS a JOIN pois AS b ON wanted = condition
