SELECT property_id, list_price, CAST(count(transaction_id) AS INTEGER) AS comparables,
    max(transaction_id) FILTER (place = 1) AS latest_comparable_id, median(unit_price) AS median_price_per_sqft,
    median(unit_price) * square_footage AS suggested_price
FROM (
    SELECT home.property_id, home.list_price, home.square_footage, transaction_id, unit_price,
        row_number() OVER (PARTITION BY home.property_id ORDER BY closing_date DESC, transaction_id DESC) AS place
    FROM listings AS home
    LEFT JOIN ${measured_sales} AS sale ON sale.zip_code = home.zip_code AND sale.type_name = home.type_name
        AND sale.property_id <> home.property_id AND home.date_listed - closing_date BETWEEN 1 AND 365
    WHERE home.current_status = 'active' AND home.square_footage > 0
)
WHERE place <= 5 GROUP BY property_id, list_price, square_footage
