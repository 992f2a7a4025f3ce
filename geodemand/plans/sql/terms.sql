WITH
-- The lines of all archived files, with their seven unquoted fields if they are well formed.
file_lines AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){6}') THEN [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields,
        [if(regexp_full_match(field, ' *[+-]?[0-9]+(\.[0-9]+)? *'), trim(field)::DOUBLE, NULL) FOR field IN fields]
            AS numbers
    FROM (
        SELECT 'calls' AS archive, file_id, line_no, line_text FROM call_lines
        UNION ALL
        SELECT 'map', 0, line_no, line_text FROM map_lines
    )
),
call_records AS NOT MATERIALIZED (
    SELECT file_id, fields[1] AS address, fields[2] AS call_type, fields[3] AS datetime_text, numbers[4] AS latitude,
        numbers[5] AS longitude, fields[6] AS report_location, fields[7] AS incident_number
    FROM file_lines
    WHERE archive = 'calls' AND line_no > 1 AND fields IS NOT NULL
),
map_records AS NOT MATERIALIZED (
    SELECT fields[list_position(names, 'city_feature')] AS city_feature,
        fields[list_position(names, 'common_name')] AS common_name,
        fields[list_position(names, 'address')] AS address,
        fields[list_position(names, 'website')] AS website,
        numbers[list_position(names, 'longitude')] AS longitude,
        numbers[list_position(names, 'latitude')] AS latitude,
        fields[list_position(names, 'map_location')] AS map_location
    FROM file_lines, (
        SELECT [lower(replace(trim(field, ' '), ' ', '_')) FOR field IN fields] AS names
        FROM file_lines
        WHERE archive = 'map' AND line_no = 1
    )
    WHERE archive = 'map' AND line_no > 1 AND fields IS NOT NULL
),

-- The calls of the log, the files and the feed, with their time and whether they are clean.
calls_with_time_parts AS NOT MATERIALIZED (
    SELECT *, upper(trim(datetime_text, ' ')) AS text,
        -- Slash text is rewritten in the order of dash text, and only it may have AM or PM.
        regexp_extract(
            if(
                contains(datetime_text, '/'),
                regexp_replace(text, '^(\d\d?)/(\d\d?)/(\d{4}) ([\d:]+) ([AP]M) |^', '\3-\1-\2T\4\5 '),
                regexp_replace(text, '[AP]M', '?')
            ),
            '^(\d{4})-(\d\d?)-(\d\d?)T(\d\d?):([0-5]?\d):([0-5]?\d)([AP]M)? (?:Z|([+-])(\d\d)(?::?([0-5]\d))?)(?: |$)',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'half', 'sign', 'oh', 'om']
        ) AS p
    FROM (
        SELECT 'log' AS source, * FROM call_log
        UNION ALL BY NAME
        SELECT 'files' AS source, * FROM call_records
        UNION ALL BY NAME
        SELECT DISTINCT 'feed' AS source, * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at)
        FROM call_feed
    )
),
timed_calls AS NOT MATERIALIZED (
    SELECT * EXCLUDE (p),
        try_cast(p.h AS INT) AS stated_hour,
        coalesce(try_cast(p.oh AS INT), 0) * 60 + coalesce(try_cast(p.om AS INT), 0) AS offset_minutes,
        CASE WHEN if(p.half = '', stated_hour <= 23, stated_hour BETWEEN 1 AND 12) AND offset_minutes <= 18 * 60 THEN
            try_cast(concat_ws('-', p.y, p.mo, p.d) AS DATE)
            + to_hours(if(p.half = '', stated_hour, stated_hour % 12 + if(p.half = 'PM', 12, 0)))
            + to_minutes(try_cast(p.mi AS INT) - if(p.sign = '-', -offset_minutes, offset_minutes))
            + to_seconds(try_cast(p.s AS INT))
        END AS call_time
    FROM calls_with_time_parts
),
all_calls AS NOT MATERIALIZED (
    SELECT *,
        year(call_time)::INT AS call_year,
        month(call_time)::INT AS call_month,
        nullif(lower(trim(address, ' ')), '') AS address_key,
        coalesce(isfinite(latitude) AND isfinite(longitude), false) AS has_point,
        coalesce(call_time IS NOT NULL AND call_type <> '' AND incident_number <> '' AND has_point, false) AS is_clean
    FROM timed_calls
),
logged_calls AS (SELECT *, row_number() OVER () AS call_id FROM all_calls WHERE source = 'log'),
clean_calls AS (SELECT * FROM logged_calls WHERE is_clean),
deliveries AS (SELECT * FROM all_calls WHERE source = 'feed'),
last_deliveries AS (
    SELECT * FROM deliveries
    WHERE incident_number <> ''
    QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY received_at DESC, delivery_id DESC) = 1
),

-- The fire stations of both editions of the map.
located_stations AS NOT MATERIALIZED (
    SELECT *, common_name AS station_name,
        coalesce(address <> '' AND website <> '' AND map_location <> '', false) AS is_complete
    FROM (SELECT 'old' AS edition, * FROM city_map UNION ALL BY NAME SELECT 'new' AS edition, * FROM map_records)
    WHERE city_feature = 'Fire Stations' AND common_name <> '' AND isfinite(latitude) AND isfinite(longitude)
),
stations AS (SELECT * FROM located_stations WHERE edition = 'old' AND is_complete),
new_stations AS (SELECT * FROM located_stations WHERE edition = 'new' AND is_complete),

-- Calls paired with stations.
pairs AS NOT MATERIALIZED (SELECT c.*, s.station_name, distance_km(s, c) AS km FROM clean_calls c, stations s),
matches AS NOT MATERIALIZED (SELECT * FROM pairs QUALIFY km = min(km) OVER (PARTITION BY incident_number)),
counts AS (SELECT call_year, call_month, call_type, station_name, count(*) AS occurrences FROM matches GROUP BY ALL),
local_calls AS (
    SELECT * FROM pairs
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND km <= 50
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY km, station_name) = 1
),
delivery_matches AS (
    SELECT d.*, s.station_name, distance_km(s, d) AS km
    FROM deliveries d, stations s
    WHERE is_clean
    QUALIFY km = min(km) OVER (PARTITION BY delivery_id)
),
local_deliveries AS (
    SELECT * FROM delivery_matches
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND km <= 50
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY station_name) = 1
)
