SELECT 'employees' AS table_name, employee_id AS row_id, 'commission_rate' AS rule
FROM employees WHERE commission_rate < 0 OR commission_rate > 15
UNION ALL
SELECT 'client_accounts', client_id, 'company_client' FROM client_accounts
WHERE client_type <> 'individual' AND (client_type <> 'company' OR company_name IS NULL)
UNION ALL
SELECT 'listings', property_id, 'list_price' FROM listings WHERE list_price <= 0
UNION ALL
SELECT 'listings', property_id, 'sold_price' FROM listings WHERE sold_price <= 0
UNION ALL
SELECT 'appointments', appointment_id, 'duration' FROM appointments WHERE duration_minutes < 1 OR duration_minutes > 480
UNION ALL
SELECT 'deals', transaction_id, 'transaction_parties' FROM deals
WHERE (transaction_type, list_count([buyer_id, seller_id]), list_count([renter_id, landlord_id]))
    NOT IN (('sale', 2, 0), ('rental', 0, 2))
UNION ALL
SELECT 'deals', transaction_id, 'amounts' FROM deals WHERE transaction_amount <= 0 OR offer_amount <= 0
UNION ALL
SELECT 'deals', transaction_id, 'commission_amounts' FROM deals WHERE commission.total_amount <= 0
UNION ALL
SELECT 'leases', lease_id, 'lease_dates' FROM leases WHERE lease_end_date <= lease_start_date
UNION ALL
SELECT 'leases', lease_id, 'lease_amounts' FROM leases WHERE monthly_rent <= 0 OR security_deposit < 0
