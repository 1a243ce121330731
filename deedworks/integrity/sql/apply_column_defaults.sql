SELECT table_name, column_name, counts.*
FROM (
    SELECT 'offices', 'is_active',
        {{default_counts is_active; true}} FROM offices
    UNION ALL SELECT 'employees', 'commission_rate',
        {{default_counts commission_rate; 3.00}} FROM employees
    UNION ALL SELECT 'client_accounts', 'is_vip',
        {{default_counts is_vip; false}} FROM client_accounts
    UNION ALL SELECT 'deals', 'status',
        {{default_counts status; 'pending'}} FROM deals
    UNION ALL SELECT 'lease_payments', 'status',
        {{default_counts status; 'completed'}} FROM lease_payments
    UNION ALL SELECT 'appointments', 'duration_minutes',
        {{default_counts duration_minutes; 60}} FROM appointments
    UNION ALL SELECT 'appointments', 'appointment_type',
        {{default_counts appointment_type; 'showing'}} FROM appointments
    UNION ALL SELECT 'appointments', 'status',
        {{default_counts status; 'scheduled'}} FROM appointments
    UNION ALL SELECT 'campaigns', 'leads_generated',
        {{default_counts leads_generated; 0}} FROM campaigns
    UNION ALL SELECT 'campaigns', 'status',
        {{default_counts status; 'planned'}} FROM campaigns
    UNION ALL SELECT 'leads', 'lead_status',
        {{default_counts lead_status; 'new'}} FROM leads
    UNION ALL SELECT 'listings', 'updated_at',
        {{default_counts updated_at; TIMESTAMP '2025-10-01'}} FROM listings
    UNION ALL SELECT 'offices', 'created_at',
        {{default_counts created_at; TIMESTAMP '2025-10-01'}} FROM offices
    UNION ALL SELECT 'employees', 'created_at',
        {{default_counts created_at; TIMESTAMP '2025-10-01'}} FROM employees
    UNION ALL SELECT 'client_accounts', 'created_at',
        {{default_counts created_at; TIMESTAMP '2025-10-01'}} FROM client_accounts
    UNION ALL SELECT 'listings', 'created_at',
        {{default_counts created_at; TIMESTAMP '2025-10-01'}} FROM listings
    UNION ALL SELECT 'deals', 'created_at',
        {{default_counts created_at; TIMESTAMP '2025-10-01'}} FROM deals
    UNION ALL SELECT 'leases', 'created_at',
        {{default_counts created_at; TIMESTAMP '2025-10-01'}} FROM leases
    UNION ALL SELECT 'lease_payments', 'created_at',
        {{default_counts created_at; TIMESTAMP '2025-10-01'}} FROM lease_payments
    UNION ALL SELECT 'appointments', 'created_at',
        {{default_counts created_at; TIMESTAMP '2025-10-01'}} FROM appointments
    UNION ALL SELECT 'campaigns', 'created_at',
        {{default_counts created_at; TIMESTAMP '2025-10-01'}} FROM campaigns
    UNION ALL SELECT 'leads', 'created_at',
        {{default_counts created_at; TIMESTAMP '2025-10-01'}} FROM leads
) AS defaults (table_name, column_name, counts)
