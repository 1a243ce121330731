-- Like agent_work, after the change log has been applied in order of arrival.
WITH last_updates AS (
    SELECT DISTINCT ON (entity, entity_id) * FROM ${updates_as_they_arrived} ORDER BY step DESC
)
SELECT listing_agent_id AS employee_id, 'deal' AS kind, IF(entity IS NULL, status, new_status) AS status,
    coalesce(amount, transaction_amount) AS amount, commission IS NOT NULL OR total_amount IS NOT NULL AS booked,
    coalesce(commission.total_amount, total_amount) AS earned
FROM deals LEFT JOIN last_updates ON entity = 'deal' AND entity_id = deals.transaction_id
LEFT JOIN ${commission_on_completion applied_updates=updates_as_they_arrived} AS added
    ON added.transaction_id = deals.transaction_id
UNION ALL BY NAME
SELECT assigned_agent_id AS employee_id, 'lead' AS kind, IF(entity IS NULL, lead_status, new_status) AS status
FROM leads LEFT JOIN last_updates ON entity = 'lead' AND entity_id = leads.lead_id
UNION ALL BY NAME
SELECT assigned_agent_id AS employee_id, 'client' AS kind FROM client_accounts
UNION ALL BY NAME
SELECT assigned_agent_id AS employee_id, 'client' AS kind
FROM ${convert_leads_to_clients applied_updates=updates_as_they_arrived}
