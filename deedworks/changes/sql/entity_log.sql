-- Each distinct update once per entity that it names. It is stale if a later change arrived before it.
SELECT *, coalesce(changed_at < max(changed_at) OVER (
    PARTITION BY entity, entity_id ORDER BY received_at, update_id), false) AS stale
FROM (
    SELECT 'deal' AS entity, transaction_id AS entity_id, * EXCLUDE (transaction_id, lead_id) FROM ${change_log}
    UNION
    SELECT 'lead', lead_id, * EXCLUDE (transaction_id, lead_id) FROM ${change_log}
)
WHERE entity_id IS NOT NULL
