-- uses: poi_distances
SELECT hotel.id, hotel.condition,
    count(*) FILTER (other.condition IN ('cafe', 'restaurant')) AS food,
    count(*) FILTER (other.condition IN ('bar', 'pub', 'nightclub')) AS nightlife,
    count(*) FILTER (other.condition IN ('hospital', 'pharmacy')) AS health,
    count(*) FILTER (other.condition IN ('hotel', 'hostel')) AS lodging,
    count(*) FILTER (other.condition = 'parking') AS parking,
    count(DISTINCT other.condition)::INT AS categories
FROM pois AS hotel LEFT JOIN poi_distances ON id_a = hotel.id LEFT JOIN pois AS other ON other.id = id_b
WHERE hotel.condition IN ('hotel', 'hostel') GROUP BY ALL
