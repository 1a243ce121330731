SELECT report, DATE '2025-10-01' AS as_of, row_count
FROM (VALUES
    ('top_agents_by_commission', (SELECT count(*) FROM ${top_agents_by_commission})),
    ('days_on_market_by_type', (SELECT count(*) FROM ${days_on_market_by_type})),
    ('lead_funnel_by_source', (SELECT count(*) FROM ${lead_funnel_by_source})),
    ('pool_and_garage_listings', (SELECT count(*) FROM ${pool_and_garage_listings})),
    ('office_closing_rank', (SELECT count(*) FROM ${office_closing_rank})),
    ('monthly_revenue_growth', (SELECT count(*) FROM ${monthly_revenue_growth})),
    ('buyers_who_also_sell', (SELECT count(*) FROM ${buyers_who_also_sell})),
    ('campaign_roi', (SELECT count(*) FROM ${campaign_roi}))
) AS counts (report, row_count)
