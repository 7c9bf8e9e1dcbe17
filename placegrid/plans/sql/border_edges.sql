-- uses: border_rings
SELECT layer, shape_id, part_no, ring_no, vertex_no AS edge_no, longitude AS x1, latitude AS y1,
    lead(longitude) OVER along AS x2, lead(latitude) OVER along AS y2
FROM border_rings
WINDOW along AS (PARTITION BY layer, shape_id, part_no, ring_no ORDER BY vertex_no)
QUALIFY x2 IS NOT NULL
