-- uses: node_rows
SELECT id, geonameid, country FROM node_rows
