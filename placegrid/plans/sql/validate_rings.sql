-- uses: rings, border_edges
WITH edges AS (
    SELECT *, row_number() OVER (whole_ring ORDER BY edge_no) AS place, count(*) OVER whole_ring AS edge_count
    FROM border_edges WHERE x1 <> x2 OR y1 <> y2
    WINDOW whole_ring AS (PARTITION BY layer, shape_id, part_no, ring_no)
), close_pairs AS (
    SELECT layer, shape_id, part_no, ring_no, b.place - a.place IN (1, a.edge_count - 1) AS neighbours,
        (a.x2 - a.x1) * (b.x2 - b.x1) + (a.y2 - a.y1) * (b.y2 - b.y1) < 0 AS opposed,
        sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1)) AS b_start,
        sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) AS b_end,
        sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1)) AS a_start,
        sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) AS a_end
    FROM edges AS a JOIN edges AS b USING (layer, shape_id, part_no, ring_no)
    WHERE a.place < b.place
        AND least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
        AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
), tangled AS (
    SELECT DISTINCT layer, shape_id, part_no, ring_no, true AS tangled FROM close_pairs
    WHERE CASE
        WHEN neighbours THEN b_start = 0 AND b_end = 0 AND opposed
        ELSE b_start * b_end <= 0 AND a_start * a_end <= 0
    END
), measured AS (
    SELECT layer, shape_id, part_no, ring_no, count(*) AS edge_count, sum((x2 - x1) * (y2 + y1)) AS clockwise_area
    FROM edges GROUP BY ALL
)
SELECT layer, shape_id, part_no, ring_no, was_open, (len(ring) - 1 - coalesce(edge_count, 0))::INT AS zero_edges,
    coalesce(edge_count, 0) >= 3 AND tangled IS NULL AS is_simple,
    CASE WHEN is_simple THEN clockwise_area > 0 END AS clockwise
FROM rings NATURAL LEFT JOIN measured NATURAL LEFT JOIN tangled
