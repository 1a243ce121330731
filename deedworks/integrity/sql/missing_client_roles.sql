SELECT client_id, role_type, count(*) AS deals, min(transaction_id) AS first_transaction_id
FROM (
    SELECT transaction_id, unnest([buyer_id, seller_id, renter_id, landlord_id]) AS client_id,
        unnest(['buyer', 'seller', 'renter', 'landlord']) AS role_type
    FROM deals
)
SEMI JOIN client_accounts USING (client_id) ANTI JOIN ${role_entries} USING (client_id, role_type)
GROUP BY ALL
