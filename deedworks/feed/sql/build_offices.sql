SELECT listing_office_name AS office_name, code AS office_code, 'info@' || lower(code) || '.example' AS email,
    row_number() OVER (PARTITION BY lower(code) ORDER BY row_seq) > 1 AS refused,
    coalesce(parts.address, nullif(listing_office_address, '')) AS address,
    coalesce(parts.city, 'New York') AS city, coalesce(parts.state, 'NY') AS state,
    coalesce(parts.zip_code, '10001') AS zip_code,
    coalesce(nullif(listing_office_phone, ''), '(000) 000-0000') AS phone
FROM (
    SELECT *, {{office_code listing_office_name}} AS code, {{address_parts listing_office_address}} AS parts
    FROM (SELECT DISTINCT ON (listing_office_name) * FROM ${feed_rows} WHERE listing_office_name <> '' ORDER BY row_seq)
)
