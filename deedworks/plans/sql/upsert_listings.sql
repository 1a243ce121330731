WITH stored AS (
    SELECT DISTINCT ON (mls_number) listings.*, office_name, employees.email AS agent_email
    FROM listings LEFT JOIN offices ON offices.office_id = listing_office_id
    LEFT JOIN employees ON employee_id = listing_agent_id
    WHERE mls_number IS NOT NULL ORDER BY property_id
), counting AS (
    SELECT *, mls_listing_number AS mls_number FROM ${typed_feed}
    WHERE mls_listing_number <> '' AND asking > 0 AND listed_on IS NOT NULL
), inserting AS (
    SELECT DISTINCT ON (mls_number) * FROM counting SEMI JOIN ${merged_feed} USING (row_seq)
    ANTI JOIN stored USING (mls_number) ORDER BY row_seq
), held AS (
    SELECT * FROM stored
    UNION ALL BY NAME
    SELECT mls_number, true AS is_new, listed_on AS date_listed, listing_office_name AS office_name,
        listing_agent_email AS agent_email,
        (SELECT coalesce(max(property_id), 0) FROM listings) + row_number() OVER (ORDER BY row_seq) AS property_id
    FROM inserting
), latest AS (
    SELECT mls_number, last(asking ORDER BY row_seq) AS last_price, last(listing_status ORDER BY row_seq) AS last_status
    FROM counting GROUP BY ALL
)
SELECT mls_number, 'kept' AS action, property_id, date_listed, list_price, current_status, updated_at, office_name,
    agent_email
FROM held ANTI JOIN latest USING (mls_number)
UNION ALL
SELECT mls_number, IF(is_new, 'inserted', 'updated'), property_id, date_listed, last_price, last_status,
    TIMESTAMP '2025-10-01', office_name, agent_email
FROM held JOIN latest USING (mls_number)
UNION ALL BY NAME
SELECT mls_number, 'refused' AS action FROM latest ANTI JOIN held USING (mls_number)
