SELECT DISTINCT ON (transaction_id) 'LEASE-' || transaction_id AS lease_number, mls_listing_number AS mls_number,
    starts AS lease_start_date, ends AS lease_end_date, CAST(rent AS DECIMAL(8, 2)) AS monthly_rent,
    CAST(deposit AS DECIMAL(8, 2)) AS security_deposit, nullif(lease_terms, '') AS lease_terms, 'active' AS lease_status
FROM ${valid_lease_offers} ORDER BY row_seq
