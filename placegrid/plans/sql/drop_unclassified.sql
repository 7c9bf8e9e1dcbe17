-- uses: classify_pois
SELECT * FROM classify_pois WHERE condition IS NOT NULL
