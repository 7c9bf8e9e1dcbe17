WITH texts AS (
    SELECT 'country' AS layer, geonameid AS shape_id, geojson FROM country_shapes
    UNION ALL SELECT 'province', province_id, geojson FROM province_shapes
    UNION ALL SELECT 'town', town_id, geojson FROM town_shapes
), documents AS (
    SELECT layer, shape_id, try_cast(geojson AS JSON) AS document FROM texts
), nested AS (
    SELECT *, document ->> 'type' AS border_type,
        CASE border_type
            WHEN 'Polygon' THEN [try_cast(document -> 'coordinates' AS JSON[][])]
            WHEN 'MultiPolygon' THEN try_cast(document -> 'coordinates' AS JSON[][][])
        END AS polygons
    FROM documents
)
SELECT layer, shape_id, border_type, polygons,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN coalesce(border_type, '') NOT IN ('Polygon', 'MultiPolygon') THEN 'other_type'
        WHEN list_min([coalesce(len(part), 0) FOR part IN polygons]) > 0
            AND list_min([coalesce(len(ring), 0) FOR ring IN flatten(polygons)]) >= 3
            AND list_bool_and([
                coalesce(
                    abs(try_cast((spot -> 0)::VARCHAR AS DOUBLE)) <= 180
                    AND abs(try_cast((spot -> 1)::VARCHAR AS DOUBLE)) <= 90, false)
                FOR spot IN flatten(flatten(polygons))
            ]) THEN 'valid'
        ELSE 'bad_coordinates'
    END AS status
FROM nested
