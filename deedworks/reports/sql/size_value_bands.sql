SELECT ['Small (<1000 sqft)', 'Medium (1000-1500 sqft)', 'Large (1500-2000 sqft)', 'Extra Large (>2000 sqft)']
        [1 + len(list_filter([1000, 1500, 2000], lambda bound: square_footage >= bound))] AS size_category,
    count(*) AS property_count, {{whole_mean list_price}} AS avg_list_price,
    {{round_double avg(unit_price); 2}} AS avg_price_per_sqft, {{round_double min(unit_price); 2}} AS min_price_per_sqft,
    {{round_double max(unit_price); 2}} AS max_price_per_sqft, count(*) FILTER (done) AS sold_count,
    {{whole_mean closing_date - date_listed}} AS avg_days_to_sell,
    {{percent count(*) FILTER (done); count(*)}} AS sell_through_rate
FROM (SELECT *, list_price / nullif(square_footage, 0) AS unit_price FROM listings)
LEFT JOIN (SELECT property_id, closing_date, status = 'completed' AS done FROM ${sales_of_homes}) USING (property_id)
WHERE list_price > 0 AND square_footage IS NOT NULL GROUP BY 1
