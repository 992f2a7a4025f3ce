SELECT address, call_type, datetime_text, if(isfinite(latitude), latitude, NULL) AS latitude,
    if(isfinite(longitude), longitude, NULL) AS longitude, report_location, incident_number, delivery_id
FROM (
    SELECT * FROM logged_calls ANTI JOIN last_deliveries USING (incident_number)
    UNION ALL BY NAME
    SELECT * FROM last_deliveries
)
