SELECT nullif(address, '') AS address, nullif(call_type, '') AS call_type, nullif(datetime_text, '') AS datetime_text,
    if(isfinite(latitude), latitude, NULL) AS latitude, if(isfinite(longitude), longitude, NULL) AS longitude,
    nullif(report_location, '') AS report_location, nullif(incident_number, '') AS incident_number
FROM call_log
