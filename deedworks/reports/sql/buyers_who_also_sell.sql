SELECT client_id, full_name, 'buyer, seller' AS roles
FROM client_accounts
WHERE client_id IN (
    SELECT client_id FROM ${role_entries} WHERE is_active AND role_type = 'buyer'
    INTERSECT
    SELECT client_id FROM ${role_entries} WHERE is_active AND role_type = 'seller'
)
