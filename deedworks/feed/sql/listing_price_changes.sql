SELECT mls_number, row_seq, file_date, old_price, new_price, {{percent new_price - old_price; old_price}} AS change_pct
FROM (
    SELECT mls_listing_number AS mls_number, row_seq, file_date, asking AS new_price,
        lag(asking) OVER (PARTITION BY mls_listing_number ORDER BY row_seq) AS old_price
    FROM ${typed_feed} WHERE mls_listing_number <> '' AND asking > 0 AND listed_on IS NOT NULL
)
WHERE old_price <> new_price
