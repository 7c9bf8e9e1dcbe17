-- uses: store_pois
WITH cells AS (
    SELECT country, condition, floor(longitude * 64)::INT AS cell_x, floor(latitude * 64)::INT AS cell_y,
        count(*) AS cell_pois
    FROM store_pois GROUP BY ALL
), blocks AS (
    SELECT a.*, sum(b.cell_pois)::BIGINT AS block_pois
    FROM cells AS a JOIN cells AS b USING (country, condition)
    WHERE abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1 GROUP BY ALL
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY block_pois DESC, cell_pois DESC, cell_y, cell_x) AS place FROM blocks
), peaks AS (
    SELECT a.* FROM ordered AS a JOIN ordered AS b USING (country, condition)
    WHERE abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1 GROUP BY ALL HAVING min(b.place - a.place) = 0
)
SELECT country, condition, row_number() OVER (PARTITION BY country, condition ORDER BY place)::INT AS spot_rank,
    cell_x, cell_y, cell_pois, block_pois
FROM peaks QUALIFY spot_rank <= 5
