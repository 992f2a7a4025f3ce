SELECT call_type, latitude AS incident_latitude, longitude AS incident_longitude, incident_number,
    day(call_time)::INT AS call_day, month(call_time)::INT AS call_month, year(call_time)::INT AS call_year,
    weekofyear(call_time)::INT AS week_num, isodow(call_time)::INT AS week_day,
    (isodow(call_time) >= 6)::INT AS weekend,
    hour(call_time)::INT AS hour_of_day
FROM all_calls
WHERE source = 'files' AND is_clean
