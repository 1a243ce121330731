WITH judged AS (
    SELECT row_seq, side, email, given IS NULL OR (
        row_number() OVER (PARTITION BY email ORDER BY row_seq, side) = 1
        AND email NOT IN (SELECT email FROM client_accounts)) AS is_new
    FROM ${offered_clients}
), numbered AS (
    SELECT *, IF(is_new, (SELECT coalesce(max(client_id), 0) FROM client_accounts)
                         + row_number() OVER (PARTITION BY is_new ORDER BY row_seq, side), NULL) AS own_id
    FROM judged
), holders AS (
    SELECT email, min(client_id) AS lowest
    FROM (SELECT email, client_id FROM client_accounts UNION ALL SELECT email, own_id FROM numbered) GROUP BY ALL
)
SELECT row_seq, side, email, is_new, coalesce(own_id, lowest) AS client_id FROM numbered JOIN holders USING (email)
