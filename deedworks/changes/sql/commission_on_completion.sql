SELECT transaction_id, update_id, CAST(due AS DECIMAL(10, 2)) AS total_amount,
    CAST(round(due * lister.commission_rate * 0.01, 2) AS DECIMAL(10, 2)) AS listing_amount,
    CAST(IF(selling_agent_id IS NULL, 0, round(due * closer.commission_rate * 0.01, 2)) AS DECIMAL(10, 2))
        AS selling_amount,
    'pending' AS payout_status
FROM (
    SELECT DISTINCT ON (entity_id) entity_id AS transaction_id, update_id, round(amount * 0.06, 2) AS due
    FROM ${applied_updates} WHERE entity = 'deal' AND new_status = 'completed' AND old_status <> 'completed' ORDER BY step
)
JOIN deals USING (transaction_id)
JOIN employees AS lister ON lister.employee_id = listing_agent_id
LEFT JOIN employees AS closer ON closer.employee_id = selling_agent_id
WHERE commission IS NULL AND lister.commission_rate IS NOT NULL AND due > 0 AND due < 100000000
