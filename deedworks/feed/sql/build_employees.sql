SELECT email, coalesce(names[1], 'Unknown') AS first_name,
    IF(len(names) > 1, array_to_string(names[2:], ' '), 'Agent') AS last_name,
    coalesce(nullif(phone, ''), '(000) 000-0000') AS phone, office_name, CAST(rate AS DECIMAL(4, 2)) AS commission_rate,
    printf('%s-%04d', code, row_number() OVER (PARTITION BY code ORDER BY row_seq, seat)) AS employee_code
FROM (
    SELECT DISTINCT ON (email) *, {{words name}} AS names, {{office_code office_name}} AS code
    FROM ${offered_agents} WHERE rate BETWEEN 0 AND 15 ORDER BY row_seq, seat
)
