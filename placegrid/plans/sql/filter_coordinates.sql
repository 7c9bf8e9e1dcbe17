-- uses: scan_nodes
SELECT * FROM scan_nodes WHERE latitude IS NOT NULL AND longitude IS NOT NULL
