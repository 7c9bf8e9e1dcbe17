-- uses: scan_nodes
SELECT * FROM scan_nodes WHERE tag_count > 0
