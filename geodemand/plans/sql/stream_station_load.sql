SELECT station_name, time_bucket(INTERVAL 15 MINUTES, call_time) - to_minutes(15 * steps_back) AS window_start,
    count(*) AS deliveries, count(DISTINCT incident_number) AS incidents
FROM local_deliveries, range(4) steps(steps_back)
WHERE received_at <= call_time + INTERVAL 24 HOURS
GROUP BY ALL
