-- uses: extract_pois, rings_by_angle_sum, prepare_borders
SELECT latitude, longitude, country, condition
FROM extract_pois JOIN (
    SELECT latitude, longitude, arg_max(country, geonameid) AS country
    FROM rings_by_angle_sum JOIN prepare_borders USING (geonameid) WHERE ring_no = 0 GROUP BY ALL
) USING (latitude, longitude)
