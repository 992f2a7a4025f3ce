SELECT old_station, new_station, count(*) AS calls, avg(km) AS mean_old_km, avg(new_km) AS mean_new_km
FROM (
    SELECT c.station_name AS old_station, s.station_name AS new_station, km, distance_km(s, c) AS new_km
    FROM local_calls c, new_stations s
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY new_km, new_station) = 1
)
GROUP BY ALL
