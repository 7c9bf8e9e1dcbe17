-- uses: windings
SELECT DISTINCT latitude, longitude, shape_id AS geonameid
FROM windings WHERE layer = 'country' AND crossings % 2 = 1
GROUP BY latitude, longitude, shape_id, part_no HAVING max(ring_no) = 0
