SELECT station_name, call_year, row_number() OVER (station_year ORDER BY n DESC, call_type)::INT AS type_rank,
    call_type, n AS matches, n / sum(n) OVER station_year AS share
FROM (SELECT station_name, call_year, call_type, count(*) AS n FROM matches GROUP BY ALL)
WINDOW station_year AS (PARTITION BY station_name, call_year)
QUALIFY type_rank <= 5
