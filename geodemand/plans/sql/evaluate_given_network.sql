WITH
cases AS (SELECT row_number() OVER () AS id, * FROM counts),
inputs AS (
    SELECT id,
        unnest(['bias', 'call_month', 'call_type=' || call_type, 'station_name=' || station_name]) AS from_node,
        unnest([1, coalesce((call_month::DOUBLE - 6.5) / 3.5, 0), 1, 1]) AS value
    FROM cases
),
first_layer AS (
    SELECT id, to_node AS from_node, greatest(sum(weight * value), 0) AS value
    FROM inputs JOIN net_weights USING (from_node) WHERE layer_no = 1 GROUP BY id, to_node
    UNION ALL SELECT id, 'bias', 1 FROM cases
),
second_layer AS (
    SELECT id, to_node AS from_node, greatest(sum(weight * value), 0) AS value
    FROM first_layer JOIN net_weights USING (from_node) WHERE layer_no = 2 GROUP BY id, to_node
    UNION ALL SELECT id, 'bias', 1 FROM cases
),
outputs AS (
    SELECT id, coalesce(sum(weight * value), 0) AS predicted
    FROM second_layer LEFT JOIN (SELECT * FROM net_weights WHERE layer_no = 3) USING (from_node)
    GROUP BY id
)
SELECT coalesce(call_year::VARCHAR, 'all') AS period, count(*) AS count_rows,
    avg(predicted - occurrences) AS mean_error, avg(abs(predicted - occurrences)) AS mae,
    avg(pow(predicted - occurrences, 2)) AS mse, sqrt(mse) AS rmse, 1 - mse / nullif(var_pop(occurrences), 0) AS r2
FROM cases JOIN outputs USING (id)
GROUP BY ROLLUP (call_year)
HAVING count(*) > 0
