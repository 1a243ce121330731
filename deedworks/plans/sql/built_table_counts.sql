-- How many rows each builder gives.
VALUES
    ('offices', (SELECT count(*) FROM ${build_offices})),
    ('employees', (SELECT count(*) FROM ${build_employees})),
    ('clients', (SELECT count(*) FROM ${build_clients})),
    ('client_roles', (SELECT count(*) FROM ${build_clients})),
    ('property_types', (SELECT count(*) FROM ${build_property_types})),
    ('properties', (SELECT count(*) FROM ${build_properties})),
    ('property_features', (SELECT count(*) FROM ${build_property_features})),
    ('property_media', (SELECT count(*) FROM ${build_property_media})),
    ('appointments', (SELECT count(*) FROM ${build_appointments})),
    ('transactions', (SELECT count(*) FROM ${build_transactions})),
    ('commissions', (SELECT count(*) FROM ${build_commission_ledger})),
    ('leases', (SELECT count(*) FROM ${build_leases})),
    ('payments', (SELECT count(*) FROM ${build_payments})),
    ('campaigns', (SELECT count(*) FROM ${build_campaigns})),
    ('leads', (SELECT count(*) FROM ${build_leads})),
    ('documents', (SELECT count(*) FROM ${build_documents}))
