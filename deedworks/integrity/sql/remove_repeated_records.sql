SELECT table_name, min(id) AS kept_id, count(*) - 1 AS removed
FROM (
    SELECT 'appointments' AS table_name, appointment_id AS id,
        CAST(struct_pack(*COLUMNS(* EXCLUDE (appointment_id, created_at))) AS VARCHAR) AS content FROM appointments
    UNION ALL
    SELECT 'campaigns', campaign_id, CAST(struct_pack(*COLUMNS(* EXCLUDE (campaign_id, created_at))) AS VARCHAR)
    FROM campaigns
    UNION ALL
    SELECT 'lease_payments', payment_id, CAST(struct_pack(*COLUMNS(* EXCLUDE (payment_id, created_at))) AS VARCHAR)
    FROM lease_payments
)
GROUP BY table_name, content HAVING count(*) > 1
UNION ALL
SELECT 'listings', property_id, count(*) - count(DISTINCT (feature_type, feature_name, feature_value)) AS surplus
FROM ${feature_entries} GROUP BY property_id HAVING surplus > 0
