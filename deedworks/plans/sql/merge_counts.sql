-- Each stored table's rows, and how many the feed inserts and updates.
VALUES
    ('offices', (SELECT count(*) FROM offices), (SELECT count(*) FROM ${merge_offices} WHERE action = 'inserted'), 0),
    ('employees', (SELECT count(*) FROM employees), (SELECT count(*) FROM ${merge_employees}), 0),
    ('client_accounts', (SELECT count(*) FROM client_accounts), (SELECT count(*) FROM ${merge_clients} WHERE is_new), 0),
    ('listings', (SELECT count(*) FROM listings), (SELECT count(*) FROM ${upsert_listings} WHERE action = 'inserted'),
        (SELECT count(*) FROM ${upsert_listings} WHERE action = 'updated')),
    ('deals', (SELECT count(*) FROM deals), (SELECT count(*) FROM ${upsert_deals} WHERE action = 'inserted'),
        (SELECT count(*) FROM ${upsert_deals} WHERE action = 'updated')),
    ('leases', (SELECT count(*) FROM leases), (SELECT count(*) FROM ${build_leases} ANTI JOIN leases USING (lease_number)), 0),
    ('lease_payments', (SELECT count(*) FROM lease_payments),
        (SELECT count(*) FROM ${build_payments} ANTI JOIN leases USING (lease_number)), 0),
    ('appointments', (SELECT count(*) FROM appointments), (SELECT count(*) FROM ${build_appointments}), 0),
    ('campaigns', (SELECT count(*) FROM campaigns), (SELECT count(*) FROM ${build_campaigns}), 0),
    ('leads', (SELECT count(*) FROM leads), (SELECT count(*) FROM ${build_leads}), 0)
