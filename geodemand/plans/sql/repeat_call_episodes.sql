WITH
marked AS (
    SELECT *, coalesce(call_time > lag(call_time) OVER timeline + INTERVAL 24 HOURS, true) AS starts_episode
    FROM clean_calls
    WHERE address_key IS NOT NULL
    WINDOW timeline AS (PARTITION BY address_key ORDER BY call_time)
),
numbered AS (
    SELECT *, sum(starts_episode::INT) OVER (PARTITION BY address_key ORDER BY call_time) AS episode
    FROM marked
)
SELECT address_key, min(call_time) AS first_time, max(call_time) AS last_time, count(*) AS calls,
    count(DISTINCT incident_number) AS incidents
FROM numbered
GROUP BY address_key, episode
HAVING incidents > 1
