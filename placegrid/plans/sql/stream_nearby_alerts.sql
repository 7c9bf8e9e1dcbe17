-- uses: wanted_distances
SELECT device_id, make_timestamp(epoch_us(recorded_at))::DATE AS alert_day, poi_id, position_id, distance_m
FROM positions JOIN wanted_distances USING (position_id) WHERE on_time AND distance_m <= 200
QUALIFY row_number() OVER (PARTITION BY device_id, alert_day, poi_id ORDER BY recorded_at, position_id) = 1
