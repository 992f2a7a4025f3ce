SELECT station_name, fallback_station, count(*) AS calls, avg(km) AS mean_now_km, avg(closed_km) AS mean_closed_km,
    count(*) FILTER (km <= 2 AND closed_km > 2) AS newly_far
FROM (
    SELECT c.station_name, s.station_name AS fallback_station, km, distance_km(s, c) AS closed_km
    FROM local_calls c JOIN stations s ON s.station_name <> c.station_name
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY closed_km, fallback_station) = 1
)
GROUP BY ALL
