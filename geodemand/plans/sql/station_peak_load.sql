WITH
moments AS (SELECT station_name, call_year, call_time, count(*) AS n FROM matches GROUP BY ALL),
loads AS (
    SELECT *,
        sum(n) OVER (
            PARTITION BY station_name ORDER BY call_time RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING
        )::BIGINT AS peak_matches
    FROM moments
)
SELECT station_name, call_year, peak_matches, call_time AS peak_start
FROM loads
QUALIFY row_number() OVER (PARTITION BY station_name, call_year ORDER BY peak_matches DESC, call_time) = 1
