SELECT transaction_id AS transaction_code, mls_listing_number AS mls_number, transaction_type,
    coalesce(offered_on, listed_on, DATE '2025-10-01') AS offer_date, IF(offered <> 0, offered, price) AS offer_amount,
    accepted_on AS accepted_date, closing_on AS closing_date,
    first_value(price) OVER newest AS transaction_amount, first_value(deal_status) OVER newest AS status
FROM ${typed_feed}
WHERE is_deal
WINDOW newest AS (PARTITION BY transaction_id ORDER BY row_seq DESC)
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY transaction_id)
