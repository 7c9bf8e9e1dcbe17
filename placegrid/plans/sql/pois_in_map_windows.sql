-- uses: store_pois
SELECT request_id, count(id) AS selected,
    count(id) FILTER (latitude BETWEEN south AND north AND CASE
        WHEN west <= east THEN longitude BETWEEN west AND east
        ELSE longitude >= west OR longitude <= east
    END) AS in_window
FROM (SELECT DISTINCT * FROM selection_requests) AS asked
LEFT JOIN store_pois ON asked.country = store_pois.country AND param = condition
WHERE abs(south) <= 90 AND abs(north) <= 90 AND abs(west) <= 180 AND abs(east) <= 180 AND south <= north
GROUP BY ALL
