WITH newcomers AS (
    SELECT DISTINCT ON (email) * FROM ${offered_agents} JOIN ${merge_offices} USING (office_name)
    WHERE action <> 'refused' AND email NOT IN (SELECT email FROM employees)
    ORDER BY row_seq, seat
), used AS (
    SELECT office_code, max(TRY_CAST(substr(employee_code, length(office_code) + 2) AS BIGINT)) AS highest
    FROM (SELECT DISTINCT office_code FROM newcomers) JOIN employees ON starts_with(employee_code, office_code || '-')
    WHERE regexp_full_match(substr(employee_code, length(office_code) + 2), '[0-9]{1,18}')
    GROUP BY ALL
)
SELECT email, office_name,
    printf('%s-%04d', office_code,
           coalesce(highest, 0) + row_number() OVER (PARTITION BY office_code ORDER BY row_seq, seat)) AS employee_code,
    (SELECT coalesce(max(employee_id), 0) FROM employees) + row_number() OVER (ORDER BY row_seq, seat) AS employee_id
FROM newcomers LEFT JOIN used USING (office_code)
