-- Every commission that the feed states, with the row that states it.
WITH counting AS (
    SELECT * FROM ${typed_feed}
    WHERE is_deal AND total > 0 AND total < 100000000
), parts AS (
    SELECT *, IF(contains(part, 'Listing:'), 'Listing:', IF(contains(part, 'Selling:'), 'Selling:', NULL)) AS label
    FROM (SELECT row_seq, generate_subscripts(string_split(commission_split_info, ', '), 1) AS place,
              unnest(string_split(commission_split_info, ', ')) AS part FROM counting)
), shares AS (
    SELECT row_seq, nullif(arg_max(stated, place) FILTER (label = 'Listing:'), 0) AS listing,
        nullif(arg_max(stated, place) FILTER (label = 'Selling:'), 0) AS selling
    FROM (SELECT *, {{amount replace(part, label, '')}} AS stated FROM parts) WHERE stated IS NOT NULL GROUP BY row_seq
)
SELECT row_seq, transaction_id AS transaction_code, total AS total_amount,
    CAST(CASE WHEN listing IS NOT NULL THEN listing WHEN halved THEN round(total * 0.5, 2) ELSE total END
         AS DECIMAL(12, 2)) AS listing_amount,
    CAST(CASE WHEN listing IS NOT NULL THEN coalesce(selling, 0) WHEN halved THEN round(total * 0.5, 2) ELSE 0 END
         AS DECIMAL(12, 2)) AS selling_amount,
    IF(payout_status IN ('PAID', 'Approved'), lower(payout_status), 'pending') AS payout_status
FROM (SELECT *, selling_agent_name <> '' AND selling IS NOT NULL AS halved FROM counting LEFT JOIN shares USING (row_seq))
