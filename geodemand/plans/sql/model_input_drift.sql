WITH sides AS (
    SELECT true AS in_log, call_month::VARCHAR AS call_month, call_type, station_name FROM matches
    UNION ALL
    SELECT false, call_month::VARCHAR, call_type, station_name
    FROM delivery_matches SEMI JOIN last_deliveries USING (delivery_id)
), counted AS (
    SELECT source_column, input_value, count(*) FILTER (in_log) AS log_matches,
        count(*) FILTER (NOT in_log) AS feed_matches
    FROM sides UNPIVOT (input_value FOR source_column IN (call_month, call_type, station_name))
    GROUP BY ALL
), shares AS (
    SELECT *, log_matches = 0 AS unseen,
        (log_matches + 0.5::DOUBLE) / sum(log_matches + 0.5::DOUBLE) OVER own_column AS log_share,
        (feed_matches + 0.5::DOUBLE) / sum(feed_matches + 0.5::DOUBLE) OVER own_column AS feed_share
    FROM counted
    WINDOW own_column AS (PARTITION BY source_column)
    QUALIFY least(sum(log_matches) OVER (), sum(feed_matches) OVER ()) > 0
)
SELECT *, sum(drift) OVER (PARTITION BY source_column) AS column_drift
FROM (SELECT *, (feed_share - log_share) * ln(feed_share / log_share) AS drift FROM shares)
