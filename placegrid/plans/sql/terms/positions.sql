SELECT DISTINCT *, epoch_us(received_at) - epoch_us(recorded_at) <= 3600e6 AS on_time
FROM user_positions WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
