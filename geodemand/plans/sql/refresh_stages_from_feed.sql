SELECT call_year, call_month, call_type, station_name,
    count(*) FILTER (side = 'before') AS occurrences_before, count(*) FILTER (side = 'after') AS occurrences_after
FROM (
    SELECT side, call_year, call_month, call_type, station_name, distance_km(s, c) AS km
    FROM (
        SELECT 'before' AS side, * FROM logged_calls
        UNION ALL BY NAME
        SELECT 'after' AS side, * FROM logged_calls ANTI JOIN last_deliveries USING (incident_number)
        UNION ALL BY NAME
        SELECT 'after' AS side, * FROM last_deliveries
    ) c, stations s
    WHERE is_clean
    QUALIFY km = min(km) OVER (PARTITION BY side, incident_number)
)
GROUP BY ALL
