-- uses: spots, ring_envelopes
SELECT latitude, longitude, layer, shape_id, part_no, ring_no, max_lon + 1 AS far_x, max_lat + 1 AS far_y
FROM spots JOIN ring_envelopes ON longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat
WHERE layer = 'country'
