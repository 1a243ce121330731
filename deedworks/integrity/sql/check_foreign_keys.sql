SELECT table_name, column_name, parent_table, counts.*
FROM (
    SELECT 'offices', 'manager_id', 'employees',
        {{orphan_counts manager_id; office_id; SELECT employee_id FROM employees}} FROM offices
    UNION ALL SELECT 'employees', 'office_id', 'offices',
        {{orphan_counts office_id; employee_id; SELECT office_id FROM offices}} FROM employees
    UNION ALL SELECT 'employees', 'manager_id', 'employees',
        {{orphan_counts manager_id; employee_id; SELECT employee_id FROM employees}} FROM employees
    UNION ALL SELECT 'client_accounts', 'assigned_agent_id', 'employees',
        {{orphan_counts assigned_agent_id; client_id; SELECT employee_id FROM employees}} FROM client_accounts
    UNION ALL SELECT 'listings', 'listing_office_id', 'offices',
        {{orphan_counts listing_office_id; property_id; SELECT office_id FROM offices}} FROM listings
    UNION ALL SELECT 'listings', 'listing_agent_id', 'employees',
        {{orphan_counts listing_agent_id; property_id; SELECT employee_id FROM employees}} FROM listings
    UNION ALL SELECT 'deals', 'property_id', 'listings',
        {{orphan_counts property_id; transaction_id; SELECT property_id FROM listings}} FROM deals
    UNION ALL SELECT 'deals', 'listing_agent_id', 'employees',
        {{orphan_counts listing_agent_id; transaction_id; SELECT employee_id FROM employees}} FROM deals
    UNION ALL SELECT 'deals', 'selling_agent_id', 'employees',
        {{orphan_counts selling_agent_id; transaction_id; SELECT employee_id FROM employees}} FROM deals
    UNION ALL SELECT 'deals', 'buyer_id', 'client_accounts',
        {{orphan_counts buyer_id; transaction_id; SELECT client_id FROM client_accounts}} FROM deals
    UNION ALL SELECT 'deals', 'seller_id', 'client_accounts',
        {{orphan_counts seller_id; transaction_id; SELECT client_id FROM client_accounts}} FROM deals
    UNION ALL SELECT 'deals', 'renter_id', 'client_accounts',
        {{orphan_counts renter_id; transaction_id; SELECT client_id FROM client_accounts}} FROM deals
    UNION ALL SELECT 'deals', 'landlord_id', 'client_accounts',
        {{orphan_counts landlord_id; transaction_id; SELECT client_id FROM client_accounts}} FROM deals
    UNION ALL SELECT 'leases', 'property_id', 'listings',
        {{orphan_counts property_id; lease_id; SELECT property_id FROM listings}} FROM leases
    UNION ALL SELECT 'leases', 'transaction_id', 'deals',
        {{orphan_counts transaction_id; lease_id; SELECT transaction_id FROM deals}} FROM leases
    UNION ALL SELECT 'leases', 'renter_id', 'client_accounts',
        {{orphan_counts renter_id; lease_id; SELECT client_id FROM client_accounts}} FROM leases
    UNION ALL SELECT 'leases', 'landlord_id', 'client_accounts',
        {{orphan_counts landlord_id; lease_id; SELECT client_id FROM client_accounts}} FROM leases
    UNION ALL SELECT 'leases', 'created_by', 'employees',
        {{orphan_counts created_by; lease_id; SELECT employee_id FROM employees}} FROM leases
    UNION ALL SELECT 'lease_payments', 'lease_id', 'leases',
        {{orphan_counts lease_id; payment_id; SELECT lease_id FROM leases}} FROM lease_payments
    UNION ALL SELECT 'appointments', 'agent_id', 'employees',
        {{orphan_counts agent_id; appointment_id; SELECT employee_id FROM employees}} FROM appointments
    UNION ALL SELECT 'appointments', 'client_id', 'client_accounts',
        {{orphan_counts client_id; appointment_id; SELECT client_id FROM client_accounts}} FROM appointments
    UNION ALL SELECT 'appointments', 'property_id', 'listings',
        {{orphan_counts property_id; appointment_id; SELECT property_id FROM listings}} FROM appointments
    UNION ALL SELECT 'appointments', 'created_by', 'employees',
        {{orphan_counts created_by; appointment_id; SELECT employee_id FROM employees}} FROM appointments
    UNION ALL SELECT 'campaigns', 'property_id', 'listings',
        {{orphan_counts property_id; campaign_id; SELECT property_id FROM listings}} FROM campaigns
    UNION ALL SELECT 'campaigns', 'created_by', 'employees',
        {{orphan_counts created_by; campaign_id; SELECT employee_id FROM employees}} FROM campaigns
    UNION ALL SELECT 'leads', 'property_id', 'listings',
        {{orphan_counts property_id; lead_id; SELECT property_id FROM listings}} FROM leads
    UNION ALL SELECT 'leads', 'assigned_agent_id', 'employees',
        {{orphan_counts assigned_agent_id; lead_id; SELECT employee_id FROM employees}} FROM leads
) AS links (table_name, column_name, parent_table, counts)
