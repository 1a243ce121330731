-- The leases that count for each of the two office comparisons.
SELECT 'performance' AS report, property_id, lease_id, monthly_rent FROM leases
UNION ALL
SELECT 'rating', property_id, lease_id, monthly_rent FROM leases WHERE lease_status = 'active'
