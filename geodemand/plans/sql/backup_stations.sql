SELECT latitude, longitude,
    row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_km, station_name)::INT AS station_rank,
    station_name, distance_km
FROM (SELECT latitude, longitude, station_name, min(km) AS distance_km FROM pairs GROUP BY ALL)
QUALIFY station_rank <= 3
