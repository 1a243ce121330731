-- Every deal and lead that the log reaches, as it stands afterwards, with its commission or the client that it caused.
SELECT entity, entity_id, updates, changed.status, amount,
    coalesce(deals.commission.total_amount, booked.total_amount) AS commission_total, made.email AS client_email
FROM ${apply_status_updates} AS changed
LEFT JOIN deals ON deals.transaction_id = IF(entity = 'deal', entity_id, NULL)
LEFT JOIN ${commission_on_completion} AS booked ON booked.transaction_id = deals.transaction_id
LEFT JOIN ${convert_leads_to_clients} AS made ON made.lead_id = IF(entity = 'lead', entity_id, NULL)
WHERE updates > 0
