-- uses: store_pois, border_distances
SELECT country, border_name AS other_country, condition, count(DISTINCT id) AS pois,
    count(DISTINCT id) FILTER (distance_m <= 500) AS pois_within_500m
FROM store_pois JOIN border_distances USING (id) WHERE distance_m <= 5000 AND country <> border_name GROUP BY ALL
