SELECT *
FROM (
    SELECT station_name, count(*) AS matches, count(DISTINCT incident_number) AS incidents,
        min(call_year) AS first_year, max(call_year) AS last_year
    FROM matches
    GROUP BY ALL
)
JOIN (SELECT station_name, count(*) AS count_rows, max(occurrences) AS max_occurrences FROM counts GROUP BY ALL)
    USING (station_name)
