-- uses: rings
SELECT layer, shape_id, part_no, ring_no, vertex_no, vertex.x AS longitude, vertex.y AS latitude
FROM (SELECT *, unnest(ring) AS vertex, generate_subscripts(ring, 1)::INT - 1 AS vertex_no FROM rings)
