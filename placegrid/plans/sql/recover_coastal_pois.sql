-- uses: unique_nodes, border_distances
SELECT id, condition, arg_max(border_name, border_id) AS country,
    CASE WHEN least_m < 0.001 THEN 0 ELSE least_m END AS distance_m
FROM (SELECT *, min(distance_m) OVER (PARTITION BY id) AS least_m FROM border_distances) AS near
JOIN unique_nodes USING (id)
WHERE unique_nodes.country IS NULL AND least_m <= 2000 AND near.distance_m <= least_m + 0.001
GROUP BY id, condition, least_m
