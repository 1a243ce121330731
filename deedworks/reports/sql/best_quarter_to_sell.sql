SELECT quarter, ['Q1 (Jan-Mar)', 'Q2 (Apr-Jun)', 'Q3 (Jul-Sep)', 'Q4 (Oct-Dec)'][quarter] AS season,
    count(*) AS total_sales, {{whole_mean paid}} AS avg_sale_price,
    {{whole_mean closing_date - date_listed}} AS avg_days_on_market,
    {{round_double avg(100 * paid / list_price) FILTER (list_price <> 0); 2}} AS avg_sale_to_list_ratio,
    count(*) FILTER (paid > list_price) AS sales_above_asking
FROM (SELECT *, CAST(quarter(closing_date) AS INTEGER) AS quarter FROM ${sales_of_homes})
WHERE closing_date >= DATE '2023-10-01' AND status = 'completed' GROUP BY quarter
