-- The last completed deal of each stored listing, and how many there are.
SELECT DISTINCT ON (property_id) property_id, count(*) OVER (PARTITION BY property_id) AS closings,
    transaction_id AS closed_by, IF(transaction_type = 'sale', 'sold', 'rented') AS current_status,
    closing_date AS date_sold, transaction_amount AS sold_price
FROM deals SEMI JOIN listings USING (property_id)
WHERE status = 'completed' AND transaction_type IN ('sale', 'rental')
ORDER BY transaction_id DESC
