SELECT * EXCLUDE (closings), TIMESTAMP '2025-10-01' AS updated_at FROM ${listing_closings}
UNION ALL
SELECT property_id, NULL, current_status, date_sold, sold_price, updated_at
FROM listings ANTI JOIN ${listing_closings} USING (property_id)
