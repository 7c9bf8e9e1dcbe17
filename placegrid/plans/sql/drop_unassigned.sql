-- uses: node_rows
SELECT id, country FROM node_rows WHERE country IS NOT NULL
