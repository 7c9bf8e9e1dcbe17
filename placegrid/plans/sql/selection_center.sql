-- uses: selection_viewports
SELECT country, condition, poi_count, center_lat, center_lon FROM selection_viewports
