-- uses: method_verdicts
SELECT extract_name, id, latitude, longitude,
    list_contains(methods, 'angle_sum') AS angle_sum, list_contains(methods, 'crossing') AS crossing,
    list_contains(methods, 'diagonal_ray') AS diagonal_ray, list_contains(methods, 'snapped') AS snapped
FROM method_verdicts WHERE len(list_distinct(methods)) BETWEEN 1 AND 3
