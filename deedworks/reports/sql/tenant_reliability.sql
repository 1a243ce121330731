SELECT client_id, full_name, email, registration_date, record.* EXCLUDE (renter_id),
    {{percent successful_payments; total_payments_made}} AS payment_success_rate
FROM client_accounts
JOIN (
    SELECT renter_id, count(DISTINCT lease_id) AS total_leases,
        count(DISTINCT lease_id) FILTER (lease_status = 'active') AS current_leases,
        {{whole_mean monthly_rent}} AS avg_rental_amount,
        min(lease_start_date) AS first_lease_date, max(lease_end_date) AS latest_lease_end,
        count(payment_id) AS total_payments_made, count(*) FILTER (status = 'completed') AS successful_payments
    FROM leases LEFT JOIN lease_payments USING (lease_id) GROUP BY renter_id
) AS record ON renter_id = client_id
WHERE client_id IN (SELECT client_id FROM ${role_entries} WHERE role_type = 'renter' AND is_active)
