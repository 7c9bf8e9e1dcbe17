-- uses: ring_envelopes
SELECT DISTINCT id, layer, shape_id, part_no, ring_no
FROM nodes JOIN ring_envelopes ON longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat
