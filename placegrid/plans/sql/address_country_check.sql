-- uses: unique_nodes
WITH coded AS (
    SELECT country, geonameid,
        upper(trim([tag.value FOR tag IN tags IF tag.key = 'addr:country' AND tag.value IS NOT NULL][1], ' ')) AS code
    FROM unique_nodes
), compared AS (
    SELECT coded.country,
        CASE WHEN code = iso THEN 'own' WHEN code IN (SELECT iso FROM country_info) THEN 'other' END AS verdict
    FROM coded JOIN country_info USING (geonameid) WHERE code IS NOT NULL
)
SELECT country, count(*) AS checked, count(*) FILTER (verdict = 'own') AS agreeing,
    count(*) FILTER (verdict = 'other') AS conflicting, count(*) FILTER (verdict IS NULL) AS unknown_code,
    agreeing / checked AS agree_share
FROM compared GROUP BY country
