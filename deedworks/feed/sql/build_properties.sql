SELECT mls_listing_number AS mls_number, listing_office_name, listing_agent_email, listed_on AS date_listed,
    address, city, state, zip_code, bedrooms, bathrooms, area AS square_footage,
    first_value(asking) OVER (PARTITION BY mls_listing_number ORDER BY row_seq DESC) AS list_price
FROM ${typed_feed} JOIN ${parse_addresses} USING (row_seq) JOIN ${parse_bed_bath} USING (row_seq)
WHERE mls_listing_number <> '' AND asking > 0 AND listed_on IS NOT NULL
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY mls_listing_number)
