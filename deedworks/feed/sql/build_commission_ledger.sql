WITH stages AS (
    SELECT transaction_id AS transaction_code, row_seq, deal_status, round(price * 0.06, 2) AS due,
        lag(deal_status) OVER deal AS before, first_value(listing_agent_email) OVER deal AS lister,
        first_value(selling_agent_email) OVER deal AS closer, first_value(selling_agent_name) OVER deal AS closer_name
    FROM ${typed_feed} WHERE is_deal
    WINDOW deal AS (PARTITION BY transaction_id ORDER BY row_seq)
), candidates AS (
    SELECT transaction_code, row_seq, 'completion' AS origin, due AS total,
        round(due * listing.commission_rate * 0.01, 2) AS listing_share,
        IF(closer_name <> '', round(due * selling.commission_rate * 0.01, 2), 0) AS selling_share
    FROM stages
    LEFT JOIN ${build_employees} AS listing ON listing.email = lister
    LEFT JOIN ${build_employees} AS selling ON selling.email = closer
    WHERE deal_status = 'completed' AND before <> 'completed'
    UNION ALL
    SELECT transaction_code, row_seq, 'feed', total_amount, listing_amount, selling_amount FROM ${stated_commissions}
)
SELECT DISTINCT ON (transaction_code) transaction_code, origin, CAST(total AS DECIMAL(10, 2)) AS total_amount,
    CAST(listing_share AS DECIMAL(10, 2)) AS listing_amount, CAST(selling_share AS DECIMAL(10, 2)) AS selling_amount
FROM candidates
WHERE total > 0 AND total < 1e8 AND coalesce(abs(listing_share), 0) < 1e8 AND coalesce(abs(selling_share), 0) < 1e8
ORDER BY row_seq, origin
