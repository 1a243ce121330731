-- One row per entry of a client's roles.
SELECT client_id, entry.role_type, entry.is_active FROM (SELECT client_id, unnest(roles) AS entry FROM client_accounts)
