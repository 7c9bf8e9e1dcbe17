-- uses: node_rows
SELECT DISTINCT id, tag.value AS condition, country, latitude, longitude
FROM (SELECT *, unnest(tags) AS tag FROM node_rows WHERE country IS NOT NULL)
WHERE tag.key = 'tourism' AND tag.value IN ('hotel', 'hostel', 'museum', 'attraction')
    OR tag.key = 'amenity' AND tag.value IN (
        'hospital', 'pharmacy', 'bar', 'cafe', 'pub', 'nightclub', 'restaurant', 'parking', 'place_of_worship')
