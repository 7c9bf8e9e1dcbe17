-- uses: claims
SELECT latitude, longitude, max(geonameid) AS geonameid, arg_max(country, geonameid) AS country
FROM claims GROUP BY ALL
