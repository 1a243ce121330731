SELECT table_name, column_name, rule, count(*) AS bad_rows, count(DISTINCT bad) AS distinct_bad_values,
    min(id) AS first_row_id
FROM (
    SELECT 'offices', 'office_code', 'length', office_code, office_id FROM offices
        WHERE length(office_code) > 10
    UNION ALL SELECT 'offices', 'office_name', 'length', office_name, office_id FROM offices
        WHERE length(office_name) > 100
    UNION ALL SELECT 'offices', 'address', 'length', address, office_id FROM offices
        WHERE length(address) > 200
    UNION ALL SELECT 'offices', 'city', 'length', city, office_id FROM offices
        WHERE length(city) > 50
    UNION ALL SELECT 'offices', 'state', 'length', state, office_id FROM offices
        WHERE length(state) > 2
    UNION ALL SELECT 'offices', 'zip_code', 'length', zip_code, office_id FROM offices
        WHERE length(zip_code) > 10
    UNION ALL SELECT 'offices', 'phone', 'length', phone, office_id FROM offices
        WHERE length(phone) > 20
    UNION ALL SELECT 'offices', 'email', 'length', email, office_id FROM offices
        WHERE length(email) > 100
    UNION ALL SELECT 'employees', 'employee_code', 'length', employee_code, employee_id FROM employees
        WHERE length(employee_code) > 20
    UNION ALL SELECT 'employees', 'first_name', 'length', first_name, employee_id FROM employees
        WHERE length(first_name) > 50
    UNION ALL SELECT 'employees', 'last_name', 'length', last_name, employee_id FROM employees
        WHERE length(last_name) > 50
    UNION ALL SELECT 'employees', 'email', 'length', email, employee_id FROM employees
        WHERE length(email) > 100
    UNION ALL SELECT 'employees', 'phone', 'length', phone, employee_id FROM employees
        WHERE length(phone) > 20
    UNION ALL SELECT 'employees', 'job_title', 'length', job_title, employee_id FROM employees
        WHERE length(job_title) > 50
    UNION ALL SELECT 'employees', 'employment_status', 'value_list', employment_status, employee_id FROM employees
        WHERE employment_status NOT IN ('active', 'inactive', 'terminated')
    UNION ALL SELECT 'client_accounts', 'client_type', 'value_list', client_type, client_id FROM client_accounts
        WHERE client_type NOT IN ('individual', 'company')
    UNION ALL SELECT 'client_accounts', 'full_name', 'length', full_name, client_id FROM client_accounts
        WHERE length(full_name) > 150
    UNION ALL SELECT 'client_accounts', 'company_name', 'length', company_name, client_id FROM client_accounts
        WHERE length(company_name) > 150
    UNION ALL SELECT 'client_accounts', 'email', 'length', email, client_id FROM client_accounts
        WHERE length(email) > 100
    UNION ALL SELECT 'client_accounts', 'phone', 'length', phone, client_id FROM client_accounts
        WHERE length(phone) > 20
    UNION ALL SELECT 'client_accounts', 'address', 'length', address, client_id FROM client_accounts
        WHERE length(address) > 200
    UNION ALL SELECT 'client_accounts', 'city', 'length', city, client_id FROM client_accounts
        WHERE length(city) > 50
    UNION ALL SELECT 'client_accounts', 'state', 'length', state, client_id FROM client_accounts
        WHERE length(state) > 2
    UNION ALL SELECT 'client_accounts', 'zip_code', 'length', zip_code, client_id FROM client_accounts
        WHERE length(zip_code) > 10
    UNION ALL SELECT 'listings', 'mls_number', 'length', mls_number, property_id FROM listings
        WHERE length(mls_number) > 50
    UNION ALL SELECT 'listings', 'type_name', 'length', type_name, property_id FROM listings
        WHERE length(type_name) > 50
    UNION ALL SELECT 'listings', 'address', 'length', address, property_id FROM listings
        WHERE length(address) > 200
    UNION ALL SELECT 'listings', 'city', 'length', city, property_id FROM listings
        WHERE length(city) > 50
    UNION ALL SELECT 'listings', 'state', 'length', state, property_id FROM listings
        WHERE length(state) > 2
    UNION ALL SELECT 'listings', 'zip_code', 'length', zip_code, property_id FROM listings
        WHERE length(zip_code) > 10
    UNION ALL SELECT 'listings', 'current_status', 'value_list', current_status, property_id FROM listings
        WHERE current_status NOT IN ('active', 'pending', 'sold', 'rented', 'withdrawn')
    UNION ALL SELECT 'deals', 'transaction_code', 'length', transaction_code, transaction_id FROM deals
        WHERE length(transaction_code) > 30
    UNION ALL SELECT 'deals', 'transaction_type', 'value_list', transaction_type, transaction_id FROM deals
        WHERE transaction_type NOT IN ('sale', 'rental')
    UNION ALL SELECT 'deals', 'status', 'value_list', status, transaction_id FROM deals
        WHERE status NOT IN ('pending', 'in_escrow', 'completed', 'cancelled')
    UNION ALL SELECT 'leases', 'lease_number', 'length', lease_number, lease_id FROM leases
        WHERE length(lease_number) > 30
    UNION ALL SELECT 'leases', 'lease_status', 'value_list', lease_status, lease_id FROM leases
        WHERE lease_status NOT IN ('active', 'expired', 'terminated', 'renewed')
    UNION ALL SELECT 'lease_payments', 'payment_type', 'value_list', payment_type, payment_id FROM lease_payments
        WHERE payment_type NOT IN ('rent', 'deposit', 'late_fee', 'utility', 'maintenance', 'other')
    UNION ALL SELECT 'lease_payments', 'payment_method', 'value_list', payment_method, payment_id FROM lease_payments
        WHERE payment_method NOT IN ('check', 'cash', 'bank_transfer', 'online', 'money_order')
    UNION ALL SELECT 'lease_payments', 'reference_number', 'length', reference_number, payment_id FROM lease_payments
        WHERE length(reference_number) > 50
    UNION ALL SELECT 'lease_payments', 'status', 'value_list', status, payment_id FROM lease_payments
        WHERE status NOT IN ('completed', 'pending', 'failed', 'refunded')
    UNION ALL SELECT 'appointments', 'appointment_type', 'value_list', appointment_type, appointment_id FROM appointments
        WHERE appointment_type NOT IN ('showing', 'open_house', 'virtual_tour', 'inspection')
    UNION ALL SELECT 'appointments', 'status', 'value_list', status, appointment_id FROM appointments
        WHERE status NOT IN ('scheduled', 'confirmed', 'completed', 'cancelled', 'no_show')
    UNION ALL SELECT 'campaigns', 'campaign_name', 'length', campaign_name, campaign_id FROM campaigns
        WHERE length(campaign_name) > 100
    UNION ALL SELECT 'campaigns', 'campaign_type', 'value_list', campaign_type, campaign_id FROM campaigns
        WHERE campaign_type NOT IN ('online', 'print', 'social_media', 'open_house', 'email', 'direct_mail')
    UNION ALL SELECT 'campaigns', 'status', 'value_list', status, campaign_id FROM campaigns
        WHERE status NOT IN ('planned', 'active', 'paused', 'completed', 'cancelled')
    UNION ALL SELECT 'leads', 'first_name', 'length', first_name, lead_id FROM leads
        WHERE length(first_name) > 50
    UNION ALL SELECT 'leads', 'last_name', 'length', last_name, lead_id FROM leads
        WHERE length(last_name) > 50
    UNION ALL SELECT 'leads', 'email', 'length', email, lead_id FROM leads
        WHERE length(email) > 100
    UNION ALL SELECT 'leads', 'phone', 'length', phone, lead_id FROM leads
        WHERE length(phone) > 20
    UNION ALL SELECT 'leads', 'lead_source', 'value_list', lead_source, lead_id FROM leads
        WHERE lead_source NOT IN ('website', 'referral', 'walk_in', 'phone_call', 'social_media', 'advertisement', 'other')
    UNION ALL SELECT 'leads', 'interest_type', 'value_list', interest_type, lead_id FROM leads
        WHERE interest_type NOT IN ('buying', 'selling', 'renting', 'leasing')
    UNION ALL SELECT 'leads', 'preferred_location', 'length', preferred_location, lead_id FROM leads
        WHERE length(preferred_location) > 100
    UNION ALL SELECT 'leads', 'lead_status', 'value_list', lead_status, lead_id FROM leads
        WHERE lead_status NOT IN ('new', 'contacted', 'qualified', 'converted', 'closed_lost')
) AS faults (table_name, column_name, rule, bad, id)
GROUP BY ALL
