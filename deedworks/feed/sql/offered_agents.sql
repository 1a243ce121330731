-- Both agents of every row that names an office, where they have an email.
SELECT *
FROM (
    SELECT row_seq, 1 AS seat, listing_office_name AS office_name, listing_agent_email AS email,
        listing_agent_name AS name, listing_agent_phone AS phone, IF(rate <> 0, rate, 3) AS rate
    FROM ${typed_feed}
    UNION ALL
    SELECT row_seq, 2, listing_office_name, selling_agent_email, selling_agent_name, selling_agent_phone, 2.5
    FROM ${typed_feed} WHERE selling_agent_name <> ''
)
WHERE office_name <> '' AND email <> ''
