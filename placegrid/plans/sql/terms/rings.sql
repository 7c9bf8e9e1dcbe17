-- uses: shapes
WITH parts AS (
    SELECT layer, shape_id, unnest(polygons) AS part, generate_subscripts(polygons, 1)::INT - 1 AS part_no
    FROM shapes WHERE status = 'valid'
), written AS (
    SELECT layer, shape_id, part_no, unnest(part) AS spots, generate_subscripts(part, 1)::INT - 1 AS ring_no
    FROM parts
), numbers AS (
    SELECT *, [{x: (spot ->> 0)::DOUBLE, y: (spot ->> 1)::DOUBLE} FOR spot IN spots] AS vertices FROM written
)
SELECT layer, shape_id, part_no, ring_no, vertices[1] <> vertices[-1] AS was_open,
    CASE WHEN was_open THEN list_append(vertices, vertices[1]) ELSE vertices END AS ring
FROM numbers
