-- The loaded deals, if closings, deals in escrow and all other rows each come from a source of their own.
WITH told AS (
    SELECT transaction_id AS transaction_code, first(source ORDER BY row_seq) AS first_source,
        last(source ORDER BY row_seq) AS last_source, first(listing_agent_email ORDER BY row_seq) AS email
    FROM (
        SELECT *, CASE deal_status WHEN 'completed' THEN 'closings' WHEN 'in_escrow' THEN 'escrow' ELSE 'listings' END AS source
        FROM ${typed_feed} WHERE is_deal
    )
    GROUP BY ALL
)
SELECT transaction_code, first_source, last_source, status, transaction_amount, closing_date, current_status,
    employee_code AS agent_code, total_amount AS commission_total, lease_terms
FROM told
JOIN ${build_transactions} USING (transaction_code)
JOIN ${build_property_status} USING (mls_number)
JOIN ${build_employees} USING (email)
LEFT JOIN ${build_commission_ledger} USING (transaction_code)
LEFT JOIN ${build_leases} ON lease_number = 'LEASE-' || transaction_code
