-- uses: inside_by_angle_sum
SELECT DISTINCT id, geonameid FROM nodes JOIN inside_by_angle_sum USING (latitude, longitude)
