WITH months AS (SELECT station_name, call_year, call_month, count(*) AS n FROM matches GROUP BY ALL)
SELECT station_name, call_year, call_month, n AS matches,
    sum(n) OVER (PARTITION BY station_name, call_year ORDER BY call_month)::BIGINT AS year_to_date,
    coalesce(before, 0) AS prior_matches, (n - before) / before AS growth
FROM months
LEFT JOIN (SELECT station_name, call_year + 1 AS call_year, call_month, n AS before FROM months)
    USING (station_name, call_year, call_month)
