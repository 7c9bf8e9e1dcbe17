-- uses: windings
SELECT DISTINCT latitude, longitude, layer, shape_id
FROM windings WHERE turns <> 0
GROUP BY latitude, longitude, layer, shape_id, part_no HAVING max(ring_no) = 0
