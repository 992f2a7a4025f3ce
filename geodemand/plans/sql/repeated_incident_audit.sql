SELECT incident_number, count(*) AS calls, count(DISTINCT (call_type, call_time, latitude, longitude)) AS versions,
    min(call_time) AS first_time, max(call_time) AS last_time, count(own_matches) AS matched_calls,
    coalesce(sum(own_matches), 0)::BIGINT AS matches
FROM clean_calls
LEFT JOIN (SELECT call_id, count(*) AS own_matches FROM matches GROUP BY ALL) USING (call_id)
GROUP BY incident_number
HAVING count(*) > 1
