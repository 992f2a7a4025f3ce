SELECT occurrences, call_month, call_type, station_name FROM counts
