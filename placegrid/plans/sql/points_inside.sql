-- uses: claims
SELECT extract_name, id, latitude, longitude
FROM extract_nodes SEMI JOIN (SELECT *, country AS extract_name FROM claims) USING (extract_name, latitude, longitude)
