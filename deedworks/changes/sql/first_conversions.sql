-- For each email that no client has, the first lead with a phone to turn converted.
SELECT DISTINCT ON (email) leads.*, update_id, first_name || ' ' || last_name AS full_name
FROM ${applied_updates} JOIN leads ON entity = 'lead' AND entity_id = lead_id
WHERE new_status = 'converted' AND old_status <> 'converted' AND phone IS NOT NULL AND email IS NOT NULL
    AND email NOT IN (SELECT email FROM client_accounts)
ORDER BY step
