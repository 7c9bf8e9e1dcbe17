-- uses: parse_geojson, ring_envelopes, listed_countries
SELECT geonameid, lower(country) AS country, border_type, parts, rings, parsed.vertices,
    min(min_lon) AS min_lon, max(max_lon) AS max_lon, min(min_lat) AS min_lat, max(max_lat) AS max_lat
FROM parse_geojson AS parsed JOIN ring_envelopes USING (layer, shape_id) JOIN country_info ON geonameid = shape_id
WHERE layer = 'country' AND lower(country) IN (SELECT * FROM listed_countries)
GROUP BY ALL
