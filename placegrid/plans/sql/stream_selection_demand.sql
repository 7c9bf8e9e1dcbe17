WITH counted AS (
    SELECT *, floor(epoch(requested_at) / 900) - unnest([0, 1, 2, 3]) AS quarter_hour
    FROM (SELECT DISTINCT * FROM selection_requests)
    WHERE epoch_us(received_at) - epoch_us(requested_at) <= 3600e6 AND country IS NOT NULL AND param <> 'everything'
)
SELECT make_timestamp(quarter_hour::BIGINT * 900000000) AS window_start, country, param, count(*) AS requests,
    count(DISTINCT device_id) AS devices
FROM counted GROUP BY ALL
