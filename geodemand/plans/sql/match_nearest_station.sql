SELECT incident_number, station_name, call_type, call_month, call_year FROM matches
