-- Deals and leads with their stored status and amount.
SELECT 'deal' AS entity, transaction_id AS entity_id, status AS stored_status, transaction_amount AS stored_amount FROM deals
UNION ALL
SELECT 'lead', lead_id, lead_status, NULL FROM leads
