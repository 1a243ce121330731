-- Every deal, lead and client with its agent.
SELECT listing_agent_id AS employee_id, 'deal' AS kind, status, transaction_amount AS amount,
    commission IS NOT NULL AS booked, commission.total_amount AS earned
FROM deals
UNION ALL BY NAME
SELECT assigned_agent_id AS employee_id, 'lead' AS kind, lead_status AS status FROM leads
UNION ALL BY NAME
SELECT assigned_agent_id AS employee_id, 'client' AS kind FROM client_accounts
