WITH
records AS (
    SELECT station_name, call_month, max(n) AS most
    FROM (SELECT station_name, call_year, call_month, count(*) AS n FROM local_calls GROUP BY ALL)
    GROUP BY ALL
),
first_deliveries AS (
    SELECT * FROM local_deliveries
    QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY received_at, delivery_id) = 1
)
SELECT station_name, call_year, call_month, coalesce(most, 0) AS record_calls, count(*) OVER station_month AS calls,
    delivery_id, received_at
FROM first_deliveries LEFT JOIN records USING (station_name, call_month)
WINDOW station_month AS (PARTITION BY station_name, call_year, call_month)
QUALIFY row_number() OVER (station_month ORDER BY received_at, delivery_id) = record_calls + 1
