-- uses: store_pois, holders
SELECT id, country, province_id, province, condition, latitude, longitude
FROM store_pois LEFT JOIN (
    SELECT latitude, longitude, geonameid, province_id, name AS province
    FROM holders JOIN province_shapes ON layer = 'province' AND shape_id = province_id
) USING (latitude, longitude, geonameid)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY province_id DESC) = 1
