-- uses: holders, spot_countries
SELECT position_id, country, max(shape_id) FILTER (layer = 'province') AS province_id,
    max(shape_id) FILTER (layer = 'town') AS town_id
FROM user_positions LEFT JOIN spot_countries USING (latitude, longitude) LEFT JOIN holders USING (latitude, longitude)
GROUP BY ALL
