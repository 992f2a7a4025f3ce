WITH
reports AS (
    SELECT DISTINCT incident_number, call_time, latitude, longitude, epoch(call_time)::BIGINT AS second
    FROM local_calls
),
earlier AS (SELECT *, unnest([second // 600, second // 600 + 1]) AS slot FROM reports)
SELECT r.incident_number, r.call_time, r.latitude, r.longitude, e.incident_number AS earlier_incident,
    (r.second - e.second)::INT AS gap_seconds
FROM reports r JOIN earlier e ON e.slot = r.second // 600
WHERE e.incident_number <> r.incident_number AND gap_seconds BETWEEN 0 AND 600 AND distance_km(e, r) <= 0.2
QUALIFY row_number() OVER (
    PARTITION BY r.incident_number, r.call_time, r.latitude, r.longitude ORDER BY gap_seconds, earlier_incident
) = 1
