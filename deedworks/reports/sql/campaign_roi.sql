SELECT *, {{rounded total_revenue; actual_cost; 2}} AS roi_multiplier,
    {{rounded total_revenue; leads_generated; 2}} AS revenue_per_lead
FROM (
    SELECT campaign_id, campaign_name, actual_cost, leads_generated, (
        SELECT CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(22, 2)) FROM deals
        WHERE deals.property_id = campaigns.property_id AND start_date >= DATE '2024-10-01'
            AND closing_date >= start_date AND closing_date <= coalesce(end_date, DATE '2025-10-01')
    ) AS total_revenue
    FROM campaigns
)
