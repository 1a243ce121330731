SELECT entity, entity_id,
    last(new_status ORDER BY received_at, update_id) FILTER (NOT skipped) AS status, max(changed_at) AS changed_at,
    count(*) FILTER (NOT skipped) AS applied, count(*) FILTER (skipped) AS stale,
    count(*) FILTER (NOT skipped AND new_status IS DISTINCT FROM before) AS transitions
FROM (
    SELECT * RENAME (stale AS skipped),
        lag(new_status, 1, new_status) OVER (PARTITION BY entity, entity_id, stale ORDER BY received_at, update_id) AS before
    FROM ${entity_log}
)
GROUP BY entity, entity_id
