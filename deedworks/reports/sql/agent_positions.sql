SELECT employee_id, count(*) FILTER (kind = 'deal' AND status = 'completed') AS completed_deals,
    CAST(coalesce(sum(amount) FILTER (status = 'completed'), 0) AS DECIMAL(22, 2)) AS completed_amount,
    count(*) FILTER (booked) AS commissions, CAST(coalesce(sum(earned), 0) AS DECIMAL(22, 2)) AS commission_total,
    count(*) FILTER (kind = 'lead' AND status = 'converted') AS converted_leads,
    count(*) FILTER (kind = 'client') AS clients
FROM employees LEFT JOIN ${agent_work} USING (employee_id)
GROUP BY employee_id
