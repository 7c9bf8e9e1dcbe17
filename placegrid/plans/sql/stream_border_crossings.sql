-- uses: positions, spot_countries
SELECT position_id, device_id, make_timestamp(epoch_us(recorded_at)) AS crossed_at,
    lag(country) OVER (PARTITION BY device_id ORDER BY recorded_at, position_id) AS from_country, country AS to_country
FROM positions JOIN spot_countries USING (latitude, longitude) WHERE on_time
QUALIFY from_country <> to_country
