SELECT incident_number, datetime_text,
    CASE WHEN contains(datetime_text, '/') THEN 'slash' WHEN contains(datetime_text, '-') THEN 'dash' END AS time_form,
    call_time
FROM logged_calls
