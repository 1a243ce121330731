WITH stored AS (
    SELECT DISTINCT ON (transaction_code) deals.*, mls_number, email AS agent_email
    FROM deals LEFT JOIN listings USING (property_id) LEFT JOIN employees ON employee_id = deals.listing_agent_id
    ORDER BY transaction_id
), inserting AS (
    SELECT DISTINCT ON (transaction_id) * FROM ${typed_feed} SEMI JOIN ${merged_feed} USING (row_seq)
    WHERE is_deal AND transaction_id NOT IN (SELECT transaction_code FROM deals) ORDER BY row_seq
), held AS (
    SELECT * FROM stored
    UNION ALL BY NAME
    SELECT inserting.transaction_id AS transaction_code, true AS is_new, transaction_type, closing_on AS closing_date,
        mls_listing_number AS mls_number, listing_agent_email AS agent_email,
        (SELECT coalesce(max(transaction_id), 0) FROM deals) + row_number() OVER (ORDER BY row_seq) AS transaction_id
    FROM inserting
)
SELECT transaction_code, IF(fed.status IS NULL, 'kept', IF(is_new, 'inserted', 'updated')) AS action, transaction_id,
    held.transaction_type, held.closing_date, held.status AS previous_status,
    coalesce(fed.status, held.status) AS status,
    coalesce(fed.transaction_amount, held.transaction_amount) AS transaction_amount, held.mls_number, agent_email
FROM held LEFT JOIN ${build_transactions} AS fed USING (transaction_code)
UNION ALL BY NAME
SELECT transaction_code, 'refused' AS action FROM ${build_transactions} ANTI JOIN held USING (transaction_code)
