SELECT station_name, isoyear(call_time)::INT AS week_year, weekofyear(call_time)::INT AS week_num, count(*) AS matches,
    count(*) FILTER (isodow(call_time) >= 6) AS weekend_matches, count(DISTINCT incident_number) AS incidents
FROM matches
GROUP BY ALL
