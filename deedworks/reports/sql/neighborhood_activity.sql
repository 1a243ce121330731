SELECT zip_code, CAST(date_trunc('month', moment) AS DATE) AS month, count(*) FILTER (kind = 'listed') AS new_listings,
    count(*) FILTER (kind = 'asked') AS inquiries, count(*) FILTER (kind = 'seen') AS viewings,
    count(paid) AS closed_sales, median(CAST(paid AS DOUBLE)) AS median_sale_price
FROM (
    SELECT property_id, closing_date AS moment, 'sold' AS kind, paid FROM ${sales_of_homes} WHERE status = 'completed'
    UNION ALL SELECT property_id, date_listed, 'listed', NULL FROM listings
    UNION ALL SELECT property_id, created_at, 'asked', NULL FROM leads
    UNION ALL SELECT property_id, scheduled_datetime, 'seen', NULL FROM appointments WHERE status = 'completed'
)
JOIN listings USING (property_id) WHERE moment IS NOT NULL GROUP BY ALL
