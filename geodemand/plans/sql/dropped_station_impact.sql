WITH
located AS (SELECT * FROM located_stations WHERE edition = 'old'),
matches_of_located AS (
    SELECT station_name, distance_km(s, c) AS km
    FROM clean_calls c, located s
    QUALIFY km = min(km) OVER (PARTITION BY incident_number)
)
SELECT station_name, dropped, coalesce(now, 0) AS matches_now, coalesce(if_kept, 0) AS matches_if_kept
FROM (SELECT station_name, NOT bool_or(is_complete) AS dropped FROM located GROUP BY ALL)
LEFT JOIN (SELECT station_name, count(*) AS now FROM matches GROUP BY ALL) USING (station_name)
LEFT JOIN (SELECT station_name, count(*) AS if_kept FROM matches_of_located GROUP BY ALL) USING (station_name)
