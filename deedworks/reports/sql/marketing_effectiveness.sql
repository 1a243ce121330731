SELECT campaign_type, count(*) AS total_campaigns, {{whole_mean budget}} AS avg_budget,
    {{whole_mean actual_cost}} AS avg_actual_cost, {{whole_mean leads_generated}} AS avg_leads_generated,
    {{round_double avg(leads_generated / actual_cost) FILTER (actual_cost <> 0); 4}} AS leads_per_dollar,
    count(*) FILTER (sold) AS properties_sold, {{percent count(*) FILTER (sold); count(*)}} AS success_rate
FROM campaigns JOIN (SELECT property_id, current_status = 'sold' AS sold FROM listings) USING (property_id)
WHERE start_date >= DATE '2024-04-01' AND status = 'completed'
GROUP BY campaign_type HAVING total_campaigns >= 5
