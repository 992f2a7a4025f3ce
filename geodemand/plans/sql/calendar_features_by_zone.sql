SELECT incident_number, datetime_text,
    day(clock)::INT AS call_day, month(clock)::INT AS call_month, year(clock)::INT AS call_year,
    weekofyear(clock)::INT AS week_num, isodow(clock)::INT AS week_day, (isodow(clock) >= 6)::INT AS weekend,
    hour(clock)::INT AS hour_of_day
FROM (SELECT *, timezone('America/Los_Angeles', timezone('UTC', call_time)) AS clock FROM logged_calls)
