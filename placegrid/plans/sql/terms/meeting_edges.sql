-- uses: border_edges
WITH by_degree AS (
    SELECT edge, unnest(generate_series(floor(least(y1, y2))::INT, floor(greatest(y1, y2))::INT)) AS degree,
        least(x1, x2) AS west, greatest(x1, x2) AS east, least(y1, y2) AS south, greatest(y1, y2) AS north
    FROM border_edges AS edge
), close_pairs AS (
    SELECT DISTINCT one.edge AS a, other.edge AS b FROM by_degree AS one JOIN by_degree AS other USING (degree)
    WHERE one.west <= other.east AND other.west <= one.east AND one.south <= other.north AND other.south <= one.north
)
SELECT a, b FROM close_pairs
WHERE sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
        * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
    AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
        * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0
