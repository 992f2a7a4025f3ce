WITH reaches AS (
    SELECT *, count(*) OVER (PARTITION BY call_id) AS names
    FROM (SELECT DISTINCT call_id, station_name FROM pairs WHERE km <= 2)
)
SELECT station_name, count(call_id) AS reached_calls, count(*) FILTER (names = 1) AS sole_calls
FROM (SELECT DISTINCT station_name FROM stations) LEFT JOIN reaches USING (station_name)
GROUP BY ALL
