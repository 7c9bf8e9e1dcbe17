-- uses: node_rows
SELECT latitude, longitude, country, condition FROM node_rows WHERE country IS NOT NULL AND condition IS NOT NULL
