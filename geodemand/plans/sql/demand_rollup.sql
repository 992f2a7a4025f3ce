SELECT call_year, station_name, call_type, count(*) AS matches, count(DISTINCT incident_number) AS incidents
FROM matches
GROUP BY CUBE (call_year, station_name, call_type)
HAVING count(*) > 0
