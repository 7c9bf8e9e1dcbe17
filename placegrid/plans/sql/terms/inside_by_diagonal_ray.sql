-- uses: ring_candidates, border_edges
WITH sides AS (
    SELECT *,
        sign((x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1)) AS point_side,
        sign((x2 - x1) * (far_y - y1) - (y2 - y1) * (far_x - x1)) AS far_side,
        sign((far_x - longitude) * (y1 - latitude) - (far_y - latitude) * (x1 - longitude)) AS start_side,
        sign((far_x - longitude) * (y2 - latitude) - (far_y - latitude) * (x2 - longitude)) AS end_side
    FROM ring_candidates JOIN border_edges USING (layer, shape_id, part_no, ring_no)
), inside AS (
    SELECT latitude, longitude, shape_id, part_no, ring_no FROM sides GROUP BY ALL
    HAVING bool_or(x1 = longitude AND y1 = latitude)
        OR count_if(point_side * far_side <= 0 AND start_side * end_side <= 0 AND greatest(x1, x2) >= longitude) % 2 = 1
)
SELECT DISTINCT latitude, longitude, shape_id AS geonameid
FROM inside GROUP BY latitude, longitude, shape_id, part_no HAVING max(ring_no) = 0
