SELECT lease_number, payment_type, IF(payment_type = 'rent', monthly_rent, security_deposit) AS amount,
    DATE '2025-10-01' AS payment_date, 'bank_transfer' AS payment_method, 'completed' AS status,
    IF(payment_type = 'rent', 'First month rent payment', 'Security deposit payment') AS notes
FROM (SELECT *, unnest(['rent', 'deposit']) AS payment_type FROM ${build_leases})
WHERE payment_type = 'rent' OR security_deposit <> 0
