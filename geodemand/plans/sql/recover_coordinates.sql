WITH
lacking AS (
    SELECT *,
        regexp_extract(
            report_location, '^\( *([+-]?\d+(?:\.\d+)?) *, *([+-]?\d+(?:\.\d+)?) *\)$', ['lat', 'lon']
        ) AS stated
    FROM logged_calls
    WHERE NOT has_point
),
usual AS (
    SELECT address_key, latitude, longitude
    FROM logged_calls
    WHERE has_point
    GROUP BY address_key, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY count(*) DESC, latitude, longitude) = 1
)
SELECT incident_number, address,
    coalesce(try_cast(stated.lat AS DOUBLE), usual.latitude) AS latitude,
    coalesce(try_cast(stated.lon AS DOUBLE), usual.longitude) AS longitude,
    CASE WHEN stated.lat <> '' THEN 'location' WHEN usual.latitude IS NOT NULL THEN 'address' ELSE 'none' END
        AS recovered_from
FROM lacking LEFT JOIN usual USING (address_key)
