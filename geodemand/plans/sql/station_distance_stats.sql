SELECT station_name, call_year, count(*) AS calls, avg(km) AS mean_km,
    list(km ORDER BY km)[ceil(calls / 2)::INT] AS median_km,
    list(km ORDER BY km)[ceil(9 * calls / 10)::INT] AS p90_km,
    max(km) AS max_km
FROM local_calls
GROUP BY station_name, call_year
