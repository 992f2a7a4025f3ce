SELECT file_id, count(*) FILTER (is_clean) AS clean_calls, count(*) FILTER (NOT is_clean) AS rejected_records,
    any_value(malformed) AS malformed_lines,
    min(call_time) FILTER (is_clean) AS first_time, max(call_time) FILTER (is_clean) AS last_time
FROM (
    SELECT file_id, count(*) FILTER (line_no > 1 AND line_text <> '' AND fields IS NULL) AS malformed
    FROM file_lines
    WHERE archive = 'calls'
    GROUP BY ALL
)
LEFT JOIN (SELECT * FROM all_calls WHERE source = 'files') USING (file_id)
GROUP BY ALL
