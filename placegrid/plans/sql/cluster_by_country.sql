-- uses: build_poi_store
SELECT * FROM build_poi_store
