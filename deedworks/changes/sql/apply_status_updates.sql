SELECT entity, entity_id, coalesce(seen, 0) AS updates, IF(seen IS NULL, stored_status, last_status) AS status,
    IF(entity = 'deal', coalesce(last_amount, stored_amount), NULL) AS amount,
    IF(entity = 'deal', entity_id IN (SELECT transaction_id FROM ${commission_on_completion}),
       entity_id IN (SELECT lead_id FROM ${convert_leads_to_clients})) AS caused_record
FROM ${stored_entities}
LEFT JOIN (
    SELECT entity, entity_id, count(*) AS seen, last(new_status ORDER BY step) AS last_status,
        last(amount ORDER BY step) AS last_amount
    FROM ${applied_updates} GROUP BY ALL
) USING (entity, entity_id)
