-- uses: unique_nodes, claims
SELECT id, claims, claimants, country, condition
FROM unique_nodes JOIN (
    SELECT latitude, longitude, count(*)::INT AS claims, string_agg(country, '|' ORDER BY geonameid) AS claimants
    FROM claims GROUP BY ALL HAVING count(*) > 1
) USING (latitude, longitude)
