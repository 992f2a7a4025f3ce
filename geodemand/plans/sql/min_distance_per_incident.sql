SELECT incident_number, count(DISTINCT call_id) AS calls, min(km) AS min_distance_km FROM pairs GROUP BY ALL
