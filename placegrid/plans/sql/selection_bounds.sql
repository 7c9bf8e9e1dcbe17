-- uses: selection_viewports
SELECT country, condition, min_lat, max_lat, min_lon, max_lon FROM selection_viewports
