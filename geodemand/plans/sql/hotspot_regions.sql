WITH RECURSIVE
dense AS (
    SELECT * FROM (
        SELECT floor(latitude * 1024)::INT AS cell_row, floor(longitude * 1024)::INT AS cell_col, count(*) AS calls
        FROM local_calls
        GROUP BY ALL
    )
    QUALIFY calls * count(*) OVER () >= 2 * sum(calls) OVER ()
),
touching AS (
    SELECT [a.cell_row, a.cell_col] AS cell, [b.cell_row, b.cell_col] AS neighbour
    FROM dense a JOIN dense b ON abs(a.cell_row - b.cell_row) <= 1 AND abs(a.cell_col - b.cell_col) <= 1
),
connected(cell, other) AS (
    SELECT cell, cell FROM touching
    UNION
    SELECT neighbour, other FROM connected JOIN touching USING (cell) WHERE other < neighbour
)
SELECT cell_row, cell_col, calls, region[1] AS region_row, region[2] AS region_col,
    count(*) OVER (PARTITION BY region) AS region_cells, sum(calls) OVER (PARTITION BY region)::BIGINT AS region_calls
FROM dense JOIN (SELECT cell, min(other) AS region FROM connected GROUP BY ALL) ON cell = [cell_row, cell_col]
