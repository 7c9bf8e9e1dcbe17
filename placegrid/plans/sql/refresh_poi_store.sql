-- uses: winning_rows
SELECT id, version, latitude, longitude, country, condition
FROM winning_rows WHERE country IS NOT NULL AND condition IS NOT NULL
