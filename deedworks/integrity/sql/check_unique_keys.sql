SELECT table_name, column_name, key_value, count(*) AS occurrences, min(id) AS first_row_id, max(id) AS last_row_id
FROM (
    SELECT 'offices', 'office_code', office_code, office_id FROM offices
    UNION ALL SELECT 'offices', 'email', email, office_id FROM offices
    UNION ALL SELECT 'employees', 'employee_code', employee_code, employee_id FROM employees
    UNION ALL SELECT 'employees', 'email', email, employee_id FROM employees
    UNION ALL SELECT 'listings', 'mls_number', mls_number, property_id FROM listings
    UNION ALL SELECT 'deals', 'transaction_code', transaction_code, transaction_id FROM deals
    UNION ALL SELECT 'leases', 'lease_number', lease_number, lease_id FROM leases
    UNION ALL SELECT 'client_accounts', 'roles', client_id || ':' || role_type, client_id FROM ${role_entries}
) AS held (table_name, column_name, key_value, id)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
