WITH marked AS (
    SELECT *, deal_status = 'completed'
        AND row_seq = min(row_seq) FILTER (is_deal) OVER (PARTITION BY transaction_id) AS closes
    FROM ${typed_feed} WHERE mls_listing_number <> ''
)
SELECT mls_listing_number AS mls_number,
    IF(latest.closes, IF(latest.transaction_type = 'sale', 'sold', 'rented'), latest.listing_status) AS current_status,
    closing.closing_on AS date_sold, closing.price AS sold_price
FROM (SELECT DISTINCT ON (mls_listing_number) * FROM marked ORDER BY row_seq DESC) AS latest
LEFT JOIN (SELECT DISTINCT ON (mls_listing_number) * FROM marked WHERE closes ORDER BY row_seq DESC) AS closing
    USING (mls_listing_number)
