-- uses: build_poi_store
SELECT country, condition, latitude, longitude
FROM build_poi_store JOIN (VALUES
    ('italy', 'hotel'), ('greece', 'restaurant'), ('united kingdom', 'pub'), ('switzerland', 'pharmacy'),
    ('atlantis', 'hotel'), ('*', 'bar')
) AS lookups (country, condition) USING (country, condition)
