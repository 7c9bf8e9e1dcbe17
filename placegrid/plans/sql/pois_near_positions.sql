-- uses: wanted_distances, categories
SELECT position_id, wanted AS condition, count(poi_id) AS poi_count, avg(distance_m) AS mean_distance_m,
    min(near.latitude) AS min_lat, max(near.latitude) AS max_lat,
    min(near.longitude) AS min_lon, max(near.longitude) AS max_lon
FROM positions LEFT JOIN (
    SELECT * FROM wanted_distances JOIN pois ON id = poi_id WHERE distance_m <= 1000
) AS near USING (position_id)
WHERE wanted IN (SELECT * FROM categories) GROUP BY ALL
