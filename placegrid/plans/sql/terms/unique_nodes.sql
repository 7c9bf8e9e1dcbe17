-- uses: node_rows
SELECT DISTINCT ON (id) * FROM node_rows
