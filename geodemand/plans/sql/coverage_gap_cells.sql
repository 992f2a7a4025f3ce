SELECT floor(latitude * 256)::INT AS cell_row, floor(longitude * 256)::INT AS cell_col, count(*) AS calls,
    count(*) FILTER (km > 2) AS far_calls, avg(km) AS mean_km, max(km) AS max_km
FROM local_calls
GROUP BY ALL
HAVING far_calls > 0
