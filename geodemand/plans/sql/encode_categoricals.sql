SELECT *,
    (dense_rank() OVER (ORDER BY call_type) - 1)::INT AS type_code,
    (dense_rank() OVER (ORDER BY station_name) - 1)::INT AS station_code
FROM counts
