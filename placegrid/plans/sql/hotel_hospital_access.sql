-- uses: store_pois
WITH hotels AS (
    SELECT * FROM store_pois WHERE condition IN ('hotel', 'hostel')
), distances AS (
    SELECT a.id, a.country, b.id AS hospital_id, b.country AS hospital_country,
        2 * 6371008.8 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
        )) AS metres
    FROM hotels AS a LEFT JOIN store_pois AS b ON b.condition = 'hospital'
)
SELECT id, country, first(d.hospital_id ORDER BY metres, d.hospital_id) AS hospital_id,
    first(d.hospital_country ORDER BY metres, d.hospital_id) AS hospital_country, min(metres) AS distance_m,
    first(d.hospital_id ORDER BY metres, d.hospital_id) FILTER (d.hospital_country = country) AS home_hospital_id,
    min(metres) FILTER (d.hospital_country = country) AS home_distance_m
FROM distances AS d GROUP BY id, country
