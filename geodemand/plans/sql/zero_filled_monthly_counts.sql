SELECT call_year, call_month, call_type, station_name, coalesce(occurrences, 0) AS occurrences
FROM (
    SELECT year(month_start)::INT AS call_year, month(month_start)::INT AS call_month
    FROM (
        SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS month_start
        FROM (SELECT make_date(call_year, call_month, 1) AS first_day FROM counts)
    )
)
CROSS JOIN (SELECT DISTINCT call_type FROM counts)
CROSS JOIN (SELECT DISTINCT station_name FROM stations)
LEFT JOIN counts USING (call_year, call_month, call_type, station_name)
