SELECT *, CASE
    WHEN 10 * total_transactions * count(*) OVER () >= 12 * sum(total_transactions) OVER () THEN 'High Activity'
    WHEN 10 * total_transactions * count(*) OVER () >= 8 * sum(total_transactions) OVER () THEN 'Normal Activity'
    ELSE 'Low Activity' END AS activity_level
FROM (
    SELECT CAST(month(offer_date) AS INTEGER) AS month, monthname(offer_date) AS month_name,
        CAST(quarter(offer_date) AS INTEGER) AS quarter, count(*) AS total_transactions,
        count(*) FILTER (transaction_type = 'sale') AS sales, count(*) FILTER (transaction_type = 'rental') AS rentals,
        {{whole_mean transaction_amount}} AS avg_transaction_value,
        {{percent count(*) FILTER (status = 'completed'); count(*)}} AS completion_rate
    FROM deals WHERE offer_date >= DATE '2023-10-01' GROUP BY 1, 2, 3
)
