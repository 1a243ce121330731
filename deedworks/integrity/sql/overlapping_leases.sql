WITH running AS (SELECT * FROM leases WHERE lease_status <> 'terminated' AND lease_start_date < lease_end_date)
SELECT DISTINCT ON (later.lease_id) later.lease_id, property_id, earlier.lease_id AS earlier_lease_id,
    CAST(least(earlier.lease_end_date, later.lease_end_date) - later.lease_start_date AS INTEGER) AS overlap_days
FROM running AS later JOIN running AS earlier USING (property_id)
WHERE (earlier.lease_start_date, earlier.lease_id) < (later.lease_start_date, later.lease_id)
    AND earlier.lease_end_date > later.lease_start_date
ORDER BY earlier.lease_end_date DESC, earlier.lease_id DESC
