SELECT *, CAST(rent_due - rent_paid AS DECIMAL(22, 2)) AS arrears
FROM (
    SELECT lease_id, renter_id, months_due, CAST(months_due * monthly_rent AS DECIMAL(22, 2)) AS rent_due,
        CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS rent_paid, max(payment_date) AS last_paid_on
    FROM (
        SELECT *, CAST(len(list_filter(
            range(greatest(0, date_diff('month', lease_start_date, DATE '2025-10-01') + 1)),
            lambda month: lease_start_date + to_months(CAST(month AS INTEGER)) < least(lease_end_date, DATE '2025-10-01')
        )) AS INTEGER) AS months_due
        FROM leases WHERE lease_status = 'active'
    )
    LEFT JOIN (
        SELECT lease_id, amount, payment_date FROM lease_payments
        WHERE payment_type = 'rent' AND status = 'completed' AND payment_date < DATE '2025-10-01'
    ) USING (lease_id)
    GROUP BY lease_id, renter_id, months_due, monthly_rent
)
WHERE rent_due > rent_paid
