-- The updates of stored entities in order of change time, with the status found and the amount left.
SELECT *, row_number() OVER (ORDER BY changed_at, update_id) AS step,
    lag(new_status, 1, stored_status) OVER history AS old_status,
    coalesce(last_value(new_amount IGNORE NULLS) OVER history, stored_amount) AS amount
FROM ${entity_log} JOIN ${stored_entities} USING (entity, entity_id)
WINDOW history AS (PARTITION BY entity, entity_id ORDER BY changed_at, update_id)
