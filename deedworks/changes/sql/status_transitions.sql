SELECT entity, update_id, entity_id, changed_at, old_status, new_status
FROM ${applied_updates} WHERE old_status IS DISTINCT FROM new_status
