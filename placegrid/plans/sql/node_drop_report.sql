-- uses: node_rows
SELECT
    CASE
        WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
        WHEN NOT valid THEN 'bad_coordinates'
        WHEN tag_count = 0 THEN 'no_tags'
        WHEN country IS NULL THEN 'no_country'
        WHEN condition IS NULL THEN 'no_category'
        ELSE 'stored'
    END AS outcome,
    count(*) AS node_rows, count(DISTINCT id) AS distinct_ids, count(*) / sum(count(*)) OVER () AS share
FROM node_rows GROUP BY outcome
