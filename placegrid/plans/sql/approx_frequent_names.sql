-- uses: pois
SELECT condition, name, count(*) AS pois, sum(count(*)) OVER (PARTITION BY condition)::BIGINT AS named_pois
FROM pois WHERE name IS NOT NULL GROUP BY condition, name
QUALIFY count(*) >= 2 AND count(*) >= 0.005 * named_pois
