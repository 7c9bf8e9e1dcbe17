-- uses: build_poi_store
SELECT country, condition, count(*) AS poi_count, avg(latitude) AS center_lat, avg(longitude) AS center_lon,
    min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lon, max(longitude) AS max_lon
FROM build_poi_store GROUP BY ALL
