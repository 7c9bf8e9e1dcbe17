-- uses: claims, spots, spot_countries
SELECT extract_name, id, spots.latitude, spots.longitude, country AS lies_in
FROM (
    SELECT * FROM extract_nodes
    ANTI JOIN (SELECT *, country AS extract_name FROM claims) USING (extract_name, latitude, longitude)
)
LEFT JOIN spots USING (latitude, longitude) LEFT JOIN spot_countries USING (latitude, longitude)
