-- uses: pois
SELECT a.id AS id_a, b.id AS id_b,
    2 * 6371008.8 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    )) AS distance_m
FROM pois AS a JOIN pois AS b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
WHERE a.id <> b.id AND distance_m <= 500
