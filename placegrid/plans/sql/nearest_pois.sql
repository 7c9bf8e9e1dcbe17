-- uses: wanted_distances
SELECT position_id, row_number() OVER (PARTITION BY position_id ORDER BY distance_m, poi_id)::INT AS nearness,
    poi_id, distance_m
FROM wanted_distances QUALIFY nearness <= 5
