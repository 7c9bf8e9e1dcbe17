-- uses: meeting_edges, border_rings, prepare_borders
WITH vertices AS (
    SELECT DISTINCT layer AS own_layer, shape_id AS own_id, longitude, latitude
    FROM border_rings WHERE layer <> 'province'
), in_rings AS (
    SELECT own_layer, own_id, longitude, latitude, shape_id, part_no, ring_no
    FROM vertices JOIN border_edges ON least(y1, y2) <= latitude AND latitude < greatest(y1, y2)
    WHERE layer NOT IN ('province', own_layer) AND longitude < (x2 - x1) * (latitude - y1) / (y2 - y1) + x1
    GROUP BY ALL HAVING sum(sign(y2 - y1)) <> 0
), held AS (
    SELECT DISTINCT own_layer, own_id, longitude, latitude, shape_id
    FROM in_rings GROUP BY own_layer, own_id, longitude, latitude, shape_id, part_no HAVING max(ring_no) = 0
), contacts AS (
    SELECT own_id AS town_id, shape_id AS geonameid, true AS town_vertex FROM held WHERE own_layer = 'town'
    UNION ALL SELECT shape_id, own_id, false FROM held WHERE own_layer = 'country'
    UNION ALL SELECT a.shape_id, b.shape_id, false FROM meeting_edges WHERE a.layer = 'town' AND b.layer = 'country'
), town_sizes AS (
    SELECT own_id AS town_id, count(*) AS town_vertices FROM vertices WHERE own_layer = 'town' GROUP BY ALL
)
SELECT town_id, geonameid, country, bool_and(town_vertex) AND count(*) = max(town_vertices) AS wholly_inside
FROM contacts JOIN prepare_borders USING (geonameid) JOIN town_sizes USING (town_id) GROUP BY ALL
