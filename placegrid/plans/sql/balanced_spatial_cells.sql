WITH points AS (
    SELECT DISTINCT id, latitude, longitude FROM nodes WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), cells AS (
    SELECT id, depth, least(floor((longitude + 180) / 360 * 2 ** depth), 2 ** depth - 1)::INT AS cell_x,
        least(floor((latitude + 90) / 180 * 2 ** depth), 2 ** depth - 1)::INT AS cell_y
    FROM (SELECT *, unnest(range(25))::INT AS depth FROM points)
), small_enough AS (
    SELECT * FROM cells
    QUALIFY depth = 24
        OR count(*) OVER (PARTITION BY depth, cell_x, cell_y) <= (SELECT greatest(100, count(*) / 500) FROM points)
)
SELECT depth, cell_x, cell_y, count(*) AS node_count
FROM (SELECT DISTINCT ON (id) * FROM small_enough ORDER BY id, depth) GROUP BY ALL
