-- uses: selection_viewports
SELECT DISTINCT request_id,
    CASE
        WHEN asked.country IS NULL OR param IS NULL OR param = 'everything' THEN 'refused'
        WHEN poi_count IS NULL THEN 'empty'
        ELSE 'ok'
    END AS status,
    coalesce(poi_count, 0) AS poi_count, center_lat, center_lon, min_lat, max_lat, min_lon, max_lon
FROM selection_requests AS asked
LEFT JOIN selection_viewports AS known ON asked.country = known.country AND param = condition
