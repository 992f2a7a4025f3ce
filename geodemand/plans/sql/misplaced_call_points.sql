WITH
far AS (
    SELECT latitude AS lat, longitude AS lon, first(station_name ORDER BY km, station_name) AS counted_station,
        count(DISTINCT call_id) AS calls
    FROM pairs ANTI JOIN local_calls USING (call_id)
    GROUP BY latitude, longitude
),
repairs AS (
    SELECT lat, lon, unnest(['swapped', 'longitude sign', 'latitude sign']) AS slip,
        unnest([lon, lat, -lat]) AS latitude, unnest([lat, -lon, lon]) AS longitude
    FROM far
),
best AS (
    SELECT lat, lon, slip, station_name, distance_km(s, r) AS km
    FROM repairs r, stations s
    WHERE abs(r.latitude) <= 90 AND abs(r.longitude) <= 180 AND km <= 50
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY km, slip, station_name) = 1
)
SELECT lat AS latitude, lon AS longitude, counted_station, calls,
    coalesce(slip, if(lat = 0 AND lon = 0, 'placeholder', 'unknown')) AS cause, station_name AS likely_station
FROM far LEFT JOIN best USING (lat, lon)
