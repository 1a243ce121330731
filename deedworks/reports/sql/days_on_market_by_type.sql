SELECT type_name, {{rounded sum(days); count(*); 2}} AS avg_days_on_market, count(*) AS properties_count
FROM (SELECT type_name, date_diff('day', date_listed, coalesce(date_sold, DATE '2025-10-01')) AS days FROM listings)
GROUP BY type_name
