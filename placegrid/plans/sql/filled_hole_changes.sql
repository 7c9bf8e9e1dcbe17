-- uses: unique_nodes, windings, prepare_borders
WITH filled AS (
    SELECT latitude, longitude, arg_max(country, geonameid) AS filled_country
    FROM windings JOIN prepare_borders ON layer = 'country' AND shape_id = geonameid
    WHERE ring_no = 0 AND turns <> 0 GROUP BY ALL
)
SELECT id, country, filled_country, condition
FROM unique_nodes LEFT JOIN filled USING (latitude, longitude) WHERE country IS DISTINCT FROM filled_country
