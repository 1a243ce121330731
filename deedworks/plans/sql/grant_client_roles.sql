WITH entries AS (
    SELECT client_id, unnest(roles, recursive := true), false AS is_new FROM client_accounts
), played AS (
    SELECT client_id, role_type FROM ${merge_clients feed_rows=merged_feed} JOIN ${offered_clients} USING (row_seq, side)
    UNION
    SELECT * FROM (
        SELECT unnest([buyer_id, seller_id, renter_id, landlord_id]) AS client_id,
            unnest(['buyer', 'seller', 'renter', 'landlord'])
        FROM deals
    ) SEMI JOIN client_accounts USING (client_id)
), held AS (
    SELECT client_id, role_type, bool_or(is_active IS TRUE) AS is_active, bool_or(is_new) AS added
    FROM (FROM entries UNION ALL SELECT *, true, true FROM played ANTI JOIN entries USING (client_id, role_type))
    WHERE role_type IS NOT NULL
    GROUP BY ALL
)
SELECT *, count_if(is_active AND role_type IN ('buyer', 'seller')) OVER (PARTITION BY client_id) = 2 AS buys_and_sells
FROM held
