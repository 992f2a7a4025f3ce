WITH days AS (
    SELECT station_name, call_date, sum(n)::BIGINT AS matches, first(call_type ORDER BY n DESC, call_type) AS top_type
    FROM (SELECT station_name, call_time::DATE AS call_date, call_type, count(*) AS n FROM matches GROUP BY ALL)
    GROUP BY ALL
)
SELECT d.station_name, d.call_date, d.matches, coalesce(sum(h.matches), 0) / 28 AS prior_mean, d.top_type
FROM days d
LEFT JOIN days h ON h.station_name = d.station_name AND h.call_date BETWEEN d.call_date - 28 AND d.call_date - 1
WHERE d.matches >= 3 AND d.call_date >= (SELECT min(call_date) + 28 FROM days)
GROUP BY ALL
HAVING d.matches > 2 * prior_mean
