SELECT call_year, call_month, call_type, station_name, count(*) AS occurrences
FROM delivery_matches SEMI JOIN last_deliveries USING (delivery_id)
GROUP BY ALL
