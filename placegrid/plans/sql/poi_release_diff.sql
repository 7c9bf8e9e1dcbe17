-- uses: store_pois, refresh_poi_store
SELECT id,
    CASE
        WHEN a.id IS NULL THEN 'added'
        WHEN b.id IS NULL THEN 'removed'
        WHEN a.country <> b.country OR a.condition <> b.condition THEN 'reassigned'
        WHEN a.latitude <> b.latitude OR a.longitude <> b.longitude THEN 'moved'
    END AS change,
    a.country AS old_country, a.condition AS old_condition, b.country AS new_country, b.condition AS new_condition,
    2 * 6371008.8 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    )) AS moved_m
FROM store_pois AS a FULL JOIN refresh_poi_store AS b USING (id) WHERE change IS NOT NULL
