-- uses: node_rows
SELECT id, latitude, longitude, tag_count, country FROM node_rows WHERE tag_count > 0 AND country IS NOT NULL
