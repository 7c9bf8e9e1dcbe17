-- uses: holders, prepare_borders
SELECT latitude, longitude, geonameid, country
FROM holders JOIN prepare_borders ON layer = 'country' AND shape_id = geonameid
