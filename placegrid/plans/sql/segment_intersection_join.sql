-- uses: meeting_edges
SELECT a.layer AS layer, a.shape_id AS shape_a, a.part_no AS part_a, a.ring_no AS ring_a, a.edge_no AS edge_a,
    b.shape_id AS shape_b, b.part_no AS part_b, b.ring_no AS ring_b, b.edge_no AS edge_b,
    [a.x1, a.y1, a.x2, a.y2] IN ([b.x1, b.y1, b.x2, b.y2], [b.x2, b.y2, b.x1, b.y1]) AS identical
FROM meeting_edges WHERE a.layer = b.layer AND a.shape_id < b.shape_id
