SELECT client_id, survivor_id, count(used) AS references_moved
FROM ${duplicate_client_groups}
LEFT JOIN (
    SELECT unnest([buyer_id, seller_id, renter_id, landlord_id]) AS used FROM deals
    UNION ALL SELECT unnest([renter_id, landlord_id]) FROM leases
    UNION ALL SELECT client_id FROM appointments
) ON used = client_id
WHERE client_id <> survivor_id GROUP BY ALL
