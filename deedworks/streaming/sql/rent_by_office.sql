SELECT listing_office_id AS office_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS payments,
    CAST(sum(amount) AS DECIMAL(22, 2)) AS rental_income,
    CAST(sum(IF(status = 'completed', amount, 0)) AS DECIMAL(22, 2)) AS collected
FROM lease_payments JOIN leases USING (lease_id) LEFT JOIN listings USING (property_id)
WHERE payment_type = 'rent' GROUP BY ALL
