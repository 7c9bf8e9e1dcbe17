-- uses: inside_by_diagonal_ray
SELECT DISTINCT id, geonameid FROM nodes JOIN inside_by_diagonal_ray USING (latitude, longitude)
