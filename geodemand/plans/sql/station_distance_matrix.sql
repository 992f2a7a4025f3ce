SELECT p.latitude, p.longitude, station_name, s.latitude AS station_latitude, s.longitude AS station_longitude,
    distance_km(s, p) AS distance_km
FROM (SELECT DISTINCT latitude, longitude FROM clean_calls) p,
    (SELECT DISTINCT station_name, latitude, longitude FROM stations) s
