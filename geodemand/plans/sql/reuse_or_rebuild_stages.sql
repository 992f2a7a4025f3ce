SELECT run_no, run_no = 2 AS reused, occurrences, call_month, call_type, station_name
FROM counts, (VALUES (1), (2)) runs(run_no)
UNION ALL
SELECT 3, false, count(*), call_month, call_type, station_name
FROM (
    SELECT call_year, call_month, call_type, station_name, distance_km(s, c) AS km
    FROM clean_calls c, new_stations s
    QUALIFY km = min(km) OVER (PARTITION BY incident_number)
)
GROUP BY call_year, call_month, call_type, station_name
