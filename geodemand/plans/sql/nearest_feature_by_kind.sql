WITH choices AS (
    SELECT city_feature, min({'km': distance_km(f, c), 'name': common_name}) AS nearest
    FROM local_calls c, city_map f
    WHERE city_feature <> '' AND common_name <> '' AND isfinite(f.latitude) AND isfinite(f.longitude)
    GROUP BY call_id, city_feature
)
SELECT city_feature, nearest.name AS common_name, count(*) AS calls, avg(nearest.km) AS mean_km,
    max(nearest.km) AS max_km
FROM choices
GROUP BY ALL
