SELECT geonameid, info.country, count(DISTINCT request_id) AS requests
FROM country_info AS info LEFT JOIN selection_requests AS asked ON asked.country = lower(info.country)
GROUP BY ALL
