SELECT file_id, field_no::INT AS field_no,
    max(nullif(replace(trim(fields[field_no], ' '), ' ', '_'), '')) FILTER (line_no = 1) AS column_name,
    count(fields[field_no]) FILTER (line_no > 1) AS filled_values,
    count(numbers[field_no]) FILTER (line_no > 1) AS numeric_values,
    if(2 * numeric_values > filled_values, 'double', 'string') AS inferred_type
FROM file_lines, range(1, 8) positions(field_no)
WHERE archive = 'calls'
GROUP BY file_id, field_no
