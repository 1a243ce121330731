SELECT CAST(quarter(closing_date) AS INTEGER) AS quarter, count(*) AS total_sales,
    {{whole_mean transaction_amount}} AS avg_sale_price, {{whole_mean closing_date - date_listed}} AS avg_days_on_market,
    {{round_double avg(100 * transaction_amount / list_price); 2}} AS avg_sale_to_list_ratio,
    count(*) FILTER (transaction_amount > list_price) AS sales_above_asking
FROM ${build_transactions feed_rows=valid_feed} JOIN ${build_properties feed_rows=valid_feed} USING (mls_number)
WHERE closing_date >= DATE '2023-10-01' AND status = 'completed' AND transaction_type = 'sale' GROUP BY 1
