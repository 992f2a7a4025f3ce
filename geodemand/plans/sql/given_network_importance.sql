WITH
shares AS (
    SELECT *, coalesce(abs(weight) / nullif(sum(abs(weight)) OVER (PARTITION BY layer_no, to_node), 0), 0) AS share
    FROM net_weights
    WHERE from_node <> 'bias'
),
inputs AS (
    SELECT a.from_node AS input_name, split_part(a.from_node, '=', 1) AS source_column,
        coalesce(sum(a.share * b.share * c.share), 0) AS importance
    FROM shares a
    LEFT JOIN shares b ON b.layer_no = 2 AND b.from_node = a.to_node
    LEFT JOIN shares c ON c.layer_no = 3 AND c.from_node = b.to_node
    WHERE a.layer_no = 1
    GROUP BY a.from_node
)
SELECT *, sum(importance) OVER (PARTITION BY source_column) AS column_importance FROM inputs
