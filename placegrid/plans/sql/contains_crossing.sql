-- uses: inside_by_crossing
SELECT DISTINCT id, geonameid FROM nodes JOIN inside_by_crossing USING (latitude, longitude)
