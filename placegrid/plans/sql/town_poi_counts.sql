-- uses: pois, holders, shapes
SELECT town_id, towns.name,
    count(*) FILTER (condition = 'hospital') AS hospital, count(*) FILTER (condition = 'pharmacy') AS pharmacy,
    count(*) FILTER (condition = 'hotel') AS hotel, count(*) FILTER (condition = 'hostel') AS hostel,
    count(*) FILTER (condition = 'bar') AS bar, count(*) FILTER (condition = 'cafe') AS cafe,
    count(*) FILTER (condition = 'pub') AS pub, count(*) FILTER (condition = 'nightclub') AS nightclub,
    count(*) FILTER (condition = 'restaurant') AS restaurant, count(*) FILTER (condition = 'parking') AS parking,
    count(id) AS pois, CASE WHEN population > 0 THEN 1000 * count(id) / population END AS pois_per_1000
FROM town_shapes AS towns JOIN shapes ON layer = 'town' AND shape_id = town_id AND status = 'valid'
LEFT JOIN (holders JOIN pois USING (latitude, longitude)) USING (layer, shape_id)
GROUP BY town_id, towns.name, population
