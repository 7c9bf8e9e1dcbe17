-- uses: parse_geojson
SELECT layer, shape_id, status, parts, rings, vertices FROM parse_geojson
