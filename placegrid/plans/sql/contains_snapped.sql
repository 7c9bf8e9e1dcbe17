-- uses: inside_by_snapped
SELECT DISTINCT id, geonameid FROM nodes JOIN inside_by_snapped USING (latitude, longitude)
