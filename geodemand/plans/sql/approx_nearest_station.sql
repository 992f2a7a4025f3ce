SELECT latitude, longitude, count(DISTINCT call_id) AS calls,
    first(station_name ORDER BY km, station_name) AS station_name,
    min(km) AS distance_km
FROM pairs
GROUP BY latitude, longitude
