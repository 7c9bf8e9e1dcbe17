SELECT *, coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS valid,
    coalesce(len(tags), 0)::INT AS tag_count,
    [tag.value FOR tag IN tags IF tag.value IN (
        'hospital', 'pharmacy', 'hotel', 'hostel', 'bar', 'cafe', 'pub', 'nightclub', 'restaurant', 'parking'
    )][1] AS condition,
    [tag.value FOR tag IN tags IF tag.key = 'name' AND tag.value IS NOT NULL][1] AS name
FROM (
    SELECT *, true AS visible, true AS in_snapshot FROM nodes
    UNION ALL BY NAME SELECT *, false AS in_snapshot FROM node_changes
)
