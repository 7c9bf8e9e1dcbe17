-- uses: positions, store_pois
WITH located AS (
    SELECT request_id, position_id, country, param AS condition, latitude, longitude
    FROM selection_requests AS asked JOIN positions USING (device_id)
    WHERE on_time AND epoch_us(asked.received_at) - epoch_us(requested_at) <= 3600e6
        AND epoch_us(requested_at) - epoch_us(recorded_at) BETWEEN 0 AND 600e6
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY recorded_at DESC, position_id DESC) = 1
)
SELECT request_id, position_id, id AS poi_id,
    2 * 6371008.8 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    )) AS distance_m
FROM located AS a LEFT JOIN store_pois AS b USING (country, condition)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance_m, poi_id) = 1
