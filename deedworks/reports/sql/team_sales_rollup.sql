SELECT superior_id AS employee_id, count(DISTINCT member.employee_id) AS team_size, count(transaction_id) AS team_sales,
    CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(22, 2)) AS team_volume
FROM ${superiors} AS member
LEFT JOIN deals ON listing_agent_id = member.employee_id AND transaction_type = 'sale' AND status = 'completed'
GROUP BY superior_id
