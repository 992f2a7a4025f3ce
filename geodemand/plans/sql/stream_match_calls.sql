SELECT DISTINCT delivery_id, station_name, incident_number, call_type, call_time, km AS distance_km
FROM delivery_matches
