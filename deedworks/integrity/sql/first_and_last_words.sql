-- For each column that a first row fixes: what the builders store, and the last value that a row states.
WITH stored AS (
    SELECT 'properties' AS table_name, * FROM (
        SELECT mls_number AS business_key, CAST(COLUMNS(* EXCLUDE (mls_number, list_price)) AS VARCHAR)
        FROM ${build_properties}
    ) UNPIVOT INCLUDE NULLS (stored_value FOR column_name IN (COLUMNS(* EXCLUDE business_key)))
    UNION ALL
    SELECT 'transactions', * FROM (
        SELECT transaction_code AS business_key,
            CAST(COLUMNS(* EXCLUDE (transaction_code, transaction_amount, status)) AS VARCHAR)
        FROM ${build_transactions}
    ) UNPIVOT INCLUDE NULLS (stored_value FOR column_name IN (COLUMNS(* EXCLUDE business_key)))
), stated AS (
    SELECT 'properties' AS table_name, * FROM (
        SELECT mls_listing_number AS business_key, row_seq, listing_office_name, listing_agent_email,
            listed_on::VARCHAR AS date_listed, address, city, state, zip_code, bedrooms::VARCHAR AS bedrooms,
            bathrooms::VARCHAR AS bathrooms, area::VARCHAR AS square_footage
        FROM ${typed_feed} JOIN ${parse_addresses} USING (row_seq) JOIN ${parse_bed_bath} USING (row_seq)
    ) UNPIVOT (feed_value FOR column_name IN (COLUMNS(* EXCLUDE (business_key, row_seq))))
    UNION ALL
    SELECT 'transactions', * FROM (
        SELECT transaction_id AS business_key, row_seq, mls_listing_number AS mls_number, transaction_type,
            offered_on::VARCHAR AS offer_date, nullif(offered, 0)::VARCHAR AS offer_amount,
            accepted_on::VARCHAR AS accepted_date, closing_on::VARCHAR AS closing_date
        FROM ${typed_feed} WHERE is_deal
    ) UNPIVOT (feed_value FOR column_name IN (COLUMNS(* EXCLUDE (business_key, row_seq))))
)
SELECT DISTINCT ON (table_name, business_key, column_name) *
FROM stored JOIN stated USING (table_name, business_key, column_name)
ORDER BY row_seq DESC
