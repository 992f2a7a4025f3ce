SELECT call_month, call_type, station_name, sum(occurrences)::BIGINT AS total_occurrences,
    count(*)::INT AS active_years, covered_years, total_occurrences / active_years AS mean_when_active,
    total_occurrences / covered_years AS expected_calls
FROM counts
JOIN (SELECT call_month, count(DISTINCT call_year)::INT AS covered_years FROM counts GROUP BY ALL) USING (call_month)
GROUP BY call_month, call_type, station_name, covered_years
