-- uses: rings_by_angle_sum
SELECT DISTINCT latitude, longitude, geonameid
FROM rings_by_angle_sum GROUP BY latitude, longitude, geonameid, part_no HAVING max(ring_no) = 0
