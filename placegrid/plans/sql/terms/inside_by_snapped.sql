-- uses: spots, border_edges
WITH grid_edges AS (
    SELECT shape_id, part_no, ring_no, floor(COLUMNS('^[xy][12]$') * 100 + 0.5)::BIGINT
    FROM border_edges WHERE layer = 'country'
), grid_spots AS (
    SELECT *, trunc(longitude * 100)::BIGINT AS x, trunc(latitude * 100)::BIGINT AS y FROM spots
), inside AS (
    SELECT latitude, longitude, shape_id, part_no, ring_no
    FROM grid_spots JOIN grid_edges ON least(y1, y2) <= y AND y < greatest(y1, y2)
    WHERE ((x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)) * sign(y2 - y1) > 0
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT DISTINCT latitude, longitude, shape_id AS geonameid
FROM inside GROUP BY latitude, longitude, shape_id, part_no HAVING max(ring_no) = 0
