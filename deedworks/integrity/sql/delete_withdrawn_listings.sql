SELECT property_id, count(blocks) AS blocking_rows, count(blocks) = 0 AS deleted,
    CAST(IF(count(blocks) = 0, coalesce(max(len(features)), 0), 0) AS INTEGER) AS features_deleted
FROM listings
LEFT JOIN (
    SELECT property_id, true AS blocks FROM deals
    UNION ALL SELECT property_id, true FROM leases
    UNION ALL SELECT property_id, true FROM appointments
    UNION ALL SELECT property_id, true FROM campaigns
    UNION ALL SELECT property_id, true FROM leads
) USING (property_id)
WHERE current_status = 'withdrawn' GROUP BY property_id
