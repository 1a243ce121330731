SELECT table_name, n AS row_count, n AS distinct_ids
FROM (VALUES
    ('offices', (SELECT count(*) FROM offices)),
    ('employees', (SELECT count(*) FROM employees)),
    ('client_accounts', (SELECT count(*) FROM client_accounts)),
    ('listings', (SELECT count(*) FROM listings)),
    ('deals', (SELECT count(*) FROM deals)),
    ('leases', (SELECT count(*) FROM leases)),
    ('lease_payments', (SELECT count(*) FROM lease_payments)),
    ('appointments', (SELECT count(*) FROM appointments)),
    ('campaigns', (SELECT count(*) FROM campaigns)),
    ('leads', (SELECT count(*) FROM leads)),
    ('client_roles', (SELECT count(DISTINCT (client_id, role_type)) FROM ${role_entries} WHERE role_type IS NOT NULL)),
    ('property_features', (SELECT count(feature_name) FROM ${feature_entries})),
    ('commissions', (SELECT count(*) FROM deals WHERE commission IS NOT NULL)),
    ('property_types', (SELECT count(DISTINCT type_name) FROM listings))
) AS counts (table_name, n)
