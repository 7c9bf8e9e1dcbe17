-- uses: border_rings
SELECT layer, shape_id, part_no, ring_no, ring_no > 0 AS is_hole, count(*)::INT AS vertices,
    min(longitude) AS min_lon, max(longitude) AS max_lon, min(latitude) AS min_lat, max(latitude) AS max_lat
FROM border_rings GROUP BY ALL
