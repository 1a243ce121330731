WITH RECURSIVE contacts AS (
    SELECT client_id, 'email ' || lower(trim(email, ' ')) AS contact FROM client_accounts WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT client_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g') FROM client_accounts
    WHERE regexp_matches(phone, '[1-9]')
), reach (client_id, other_id) AS (
    SELECT client_id, client_id FROM client_accounts
    UNION
    SELECT far.client_id, reach.other_id
    FROM reach JOIN contacts AS near USING (client_id) JOIN contacts AS far USING (contact)
)
SELECT client_id, min(other_id) AS survivor_id, count(*) AS group_size FROM reach GROUP BY client_id
