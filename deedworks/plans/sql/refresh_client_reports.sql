SELECT report, DATE '2025-10-01' AS as_of, row_count
FROM (VALUES
    ('amenities_by_price_band', (SELECT count(*) FROM ${amenities_by_price_band})),
    ('marketing_effectiveness', (SELECT count(*) FROM ${marketing_effectiveness})),
    ('amenity_rent_premium', (SELECT count(*) FROM ${amenity_rent_premium})),
    ('best_rental_agents', (SELECT count(*) FROM ${best_rental_agents})),
    ('tenant_reliability', (SELECT count(*) FROM ${tenant_reliability})),
    ('office_performance', (SELECT count(*) FROM ${office_performance})),
    ('best_quarter_to_sell', (SELECT count(*) FROM ${best_quarter_to_sell})),
    ('lease_term_profile', (SELECT count(*) FROM ${lease_term_profile})),
    ('monthly_market_activity', (SELECT count(*) FROM ${monthly_market_activity})),
    ('size_value_bands', (SELECT count(*) FROM ${size_value_bands})),
    ('neighborhood_security_index', (SELECT count(*) FROM ${neighborhood_security_index})),
    ('office_management_rating', (SELECT count(*) FROM ${office_management_rating}))
) AS counts (report, row_count)
