-- uses: method_verdicts
SELECT extract_name, method, count(*) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180) AS points,
    count(*) FILTER (list_contains(methods, method)) AS inside_points, inside_points / nullif(points, 0) AS inside_share
FROM (SELECT *, unnest(['angle_sum', 'crossing', 'diagonal_ray', 'snapped']) AS method FROM method_verdicts)
GROUP BY extract_name, method
