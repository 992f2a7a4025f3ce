WITH slots AS (
    SELECT station_name, isodow(call_time) AS week_day, hour(call_time) AS hour_of_day, count(*) AS n
    FROM matches GROUP BY ALL
)
SELECT station_name, week_day::INT AS week_day, hour_of_day::INT AS hour_of_day, (week_day >= 6)::INT AS weekend,
    coalesce(n, 0) AS matches, coalesce(n, 0) / total AS share
FROM (SELECT station_name, sum(n) AS total FROM slots GROUP BY ALL)
CROSS JOIN range(1, 8) days(week_day)
CROSS JOIN range(24) hours(hour_of_day)
LEFT JOIN slots USING (station_name, week_day, hour_of_day)
