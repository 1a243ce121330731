SELECT CAST(row_number() OVER (ORDER BY earned DESC NULLS FIRST, employee_id) AS INTEGER) AS rank,
    employee_id AS agent_id, first_name, last_name, CAST(earned AS DECIMAL(22, 2)) AS total_commission,
    booked AS transactions_count
FROM (
    SELECT listing_agent_id AS employee_id, sum(IF(recent, commission.total_amount, NULL)) AS earned,
        count(*) FILTER (recent) AS booked
    FROM (SELECT *, commission.created_at >= TIMESTAMP '2024-10-01' AS recent FROM deals WHERE commission IS NOT NULL)
    GROUP BY ALL
)
JOIN employees USING (employee_id)
QUALIFY rank <= 5
