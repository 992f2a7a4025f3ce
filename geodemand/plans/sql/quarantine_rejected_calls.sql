SELECT incident_number, call_type, datetime_text,
    coalesce(incident_number, '') = '' AS no_number,
    coalesce(call_type, '') = '' AS no_type,
    NOT has_point AS no_point,
    coalesce(datetime_text, '') = '' AS no_time,
    NOT no_time AND call_time IS NULL AS bad_time
FROM logged_calls
WHERE NOT is_clean
