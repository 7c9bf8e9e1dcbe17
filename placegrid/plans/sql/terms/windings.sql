-- uses: spots, border_edges
SELECT latitude, longitude, layer, shape_id, part_no, ring_no, sum(sign(y2 - y1)) AS turns, count(*) AS crossings
FROM spots JOIN border_edges ON least(y1, y2) <= latitude AND latitude < greatest(y1, y2)
WHERE longitude < (x2 - x1) * (latitude - y1) / (y2 - y1) + x1
GROUP BY ALL
