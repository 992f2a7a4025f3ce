SELECT coalesce(strftime(call_time, '%Y-%m'), 'none') AS period, count(*) AS raw_rows,
    count(*) FILTER (NOT is_clean) AS rejected, count(*) FILTER (is_clean AND own_matches IS NULL) AS unmatched,
    coalesce(sum(own_matches - 1), 0)::BIGINT AS extra_matches, coalesce(sum(own_matches), 0)::BIGINT AS matches
FROM logged_calls
LEFT JOIN (SELECT call_id, count(*) AS own_matches FROM matches GROUP BY ALL) USING (call_id)
GROUP BY ALL
