-- uses: store_pois
SELECT coalesce(country, 'all') AS country, coalesce(condition, 'all') AS condition, count(*) AS pois,
    count(*) FILTER (list_contains(keys, 'name')) AS with_name,
    count(*) FILTER (list_contains(keys, 'opening_hours')) AS with_hours,
    count(*) FILTER (list_has_any(keys, ['phone', 'contact:phone', 'website', 'contact:website'])) AS with_contact,
    count(*) FILTER (list_has_all(keys, ['addr:street', 'addr:housenumber'])) AS with_address,
    count(*) FILTER ((SELECT max(timestamp) FROM nodes) - timestamp > 1825 * 86400e3) AS stale
FROM (SELECT *, [tag.key FOR tag IN tags IF trim(tag.value, ' ') <> ''] AS keys FROM store_pois) AS described
GROUP BY CUBE (described.country, described.condition) HAVING count(*) > 0
