-- uses: inside_by_angle_sum, inside_by_crossing, inside_by_diagonal_ray, inside_by_snapped, prepare_borders
WITH found AS (
    SELECT latitude, longitude, country AS extract_name, list(method) AS methods FROM (
        SELECT *, 'angle_sum' AS method FROM inside_by_angle_sum
        UNION ALL SELECT *, 'crossing' FROM inside_by_crossing
        UNION ALL SELECT *, 'diagonal_ray' FROM inside_by_diagonal_ray
        UNION ALL SELECT *, 'snapped' FROM inside_by_snapped
    ) JOIN prepare_borders USING (geonameid) GROUP BY ALL
)
SELECT extract_name, id, latitude, longitude, coalesce(methods, []) AS methods
FROM (SELECT DISTINCT extract_name, id, latitude, longitude FROM extract_nodes)
LEFT JOIN found USING (extract_name, latitude, longitude)
