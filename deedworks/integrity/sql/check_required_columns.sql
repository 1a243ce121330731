SELECT table_name, column_name, count(*) - count(held) AS null_rows, count(held) AS empty_rows, min(row_id) AS first_row_id
FROM (
    SELECT 'offices' AS table_name, row_id, column_name, held
    FROM (SELECT office_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM offices)
    UNPIVOT INCLUDE NULLS (held FOR column_name IN (
        office_id, office_code, office_name, address, city, state, zip_code, phone, email))
    UNION ALL
    SELECT 'employees' AS table_name, row_id, column_name, held
    FROM (SELECT employee_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM employees)
    UNPIVOT INCLUDE NULLS (held FOR column_name IN (
        employee_id, employee_code, first_name, last_name, email, phone, job_title, employment_status, office_id,
        hire_date))
    UNION ALL
    SELECT 'client_accounts' AS table_name, row_id, column_name, held
    FROM (SELECT client_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM client_accounts)
    UNPIVOT INCLUDE NULLS (held FOR column_name IN (
        client_id, client_type, full_name, email, phone, registration_date))
    UNION ALL
    SELECT 'listings' AS table_name, row_id, column_name, held
    FROM (SELECT property_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM listings)
    UNPIVOT INCLUDE NULLS (held FOR column_name IN (
        property_id, type_name, listing_office_id, listing_agent_id, address, city, state, zip_code, list_price,
        current_status, date_listed))
    UNION ALL
    SELECT 'deals' AS table_name, row_id, column_name, held
    FROM (SELECT transaction_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM deals)
    UNPIVOT INCLUDE NULLS (held FOR column_name IN (
        transaction_id, transaction_code, property_id, listing_agent_id, transaction_type, offer_date,
        offer_amount, transaction_amount))
    UNION ALL
    SELECT 'leases' AS table_name, row_id, column_name, held
    FROM (SELECT lease_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM leases)
    UNPIVOT INCLUDE NULLS (held FOR column_name IN (
        lease_id, lease_number, property_id, transaction_id, renter_id, landlord_id, lease_start_date,
        lease_end_date, monthly_rent, security_deposit, lease_status, created_by))
    UNION ALL
    SELECT 'lease_payments' AS table_name, row_id, column_name, held
    FROM (SELECT payment_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM lease_payments)
    UNPIVOT INCLUDE NULLS (held FOR column_name IN (
        payment_id, lease_id, payment_date, amount, payment_type, payment_method))
    UNION ALL
    SELECT 'appointments' AS table_name, row_id, column_name, held
    FROM (SELECT appointment_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM appointments)
    UNPIVOT INCLUDE NULLS (held FOR column_name IN (
        appointment_id, agent_id, client_id, property_id, scheduled_datetime, created_by))
    UNION ALL
    SELECT 'campaigns' AS table_name, row_id, column_name, held
    FROM (SELECT campaign_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM campaigns)
    UNPIVOT INCLUDE NULLS (held FOR column_name IN (
        campaign_id, property_id, campaign_name, campaign_type, start_date, created_by))
    UNION ALL
    SELECT 'leads' AS table_name, row_id, column_name, held
    FROM (SELECT lead_id AS row_id, CAST(COLUMNS(*) AS VARCHAR) FROM leads)
    UNPIVOT INCLUDE NULLS (held FOR column_name IN (
        lead_id, first_name, last_name, lead_source, interest_type))
)
WHERE coalesce(held, '') = ''
GROUP BY ALL
