-- uses: tag_values, drop_unclassified, categories
SELECT tag_value, condition, count(DISTINCT id) AS missed_nodes
FROM (SELECT *, unnest(string_split(tag_value, ';')) AS piece FROM tag_values ANTI JOIN drop_unclassified USING (id))
JOIN categories ON condition = lower(trim(piece, ' '))
GROUP BY ALL
