-- uses: shapes, rings
SELECT layer, shape_id, status, CASE WHEN status = 'valid' THEN border_type END AS border_type, parts, rings, vertices
FROM shapes LEFT JOIN (
    SELECT layer, shape_id, count(DISTINCT part_no)::INT AS parts, count(*)::INT AS rings,
        sum(len(ring))::INT AS vertices
    FROM rings GROUP BY ALL
) USING (layer, shape_id)
