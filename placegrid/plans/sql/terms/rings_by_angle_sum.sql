-- uses: ring_candidates, border_edges
WITH angles AS (
    SELECT *, atan2(y2 - latitude, x2 - longitude) - atan2(y1 - latitude, x1 - longitude) AS angle
    FROM ring_candidates JOIN border_edges USING (layer, shape_id, part_no, ring_no)
)
SELECT latitude, longitude, shape_id AS geonameid, part_no, ring_no FROM angles GROUP BY ALL
HAVING abs(sum(CASE WHEN abs(angle) > pi() THEN angle - sign(angle) * 2 * pi() ELSE angle END)) >= pi()
