-- uses: unique_nodes
SELECT * FROM unique_nodes WHERE country IS NOT NULL AND condition IS NOT NULL
