WITH period AS (
    SELECT CAST(unnest(range(DATE '2024-10-01', DATE '2025-10-01', INTERVAL 1 DAY)) AS DATE)
), closed AS (
    SELECT unnest(list_distinct([listing_agent_id, selling_agent_id])) AS agent, transaction_amount
    FROM deals WHERE status = 'completed' AND closing_date IN (FROM period)
), shares AS (
    SELECT unnest([listing_agent_id, selling_agent_id]) AS agent,
        unnest([commission.listing_amount, commission.selling_amount]) AS share
    FROM deals WHERE CAST(commission.created_at AS DATE) IN (FROM period)
)
SELECT *, CAST(rank() OVER (PARTITION BY office_id ORDER BY earned DESC) AS INTEGER) AS office_rank
FROM (
    SELECT employee_id, office_id,
        (SELECT count(*) FROM listings WHERE listing_agent_id = employee_id AND date_listed IN (FROM period)) AS new_listings,
        (SELECT count(*) FROM appointments WHERE agent_id = employee_id AND status = 'completed'
            AND CAST(scheduled_datetime AS DATE) IN (FROM period)) AS viewings,
        (SELECT count(*) FROM closed WHERE agent = employee_id) AS closed_deals,
        (SELECT CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(22, 2)) FROM closed WHERE agent = employee_id)
            AS closed_volume,
        (SELECT CAST(coalesce(sum(share), 0) AS DECIMAL(22, 2)) FROM shares WHERE agent = employee_id) AS earned
    FROM employees
)
