SELECT type_name, row_number() OVER (ORDER BY min(row_seq)) AS type_id,
    'Property type: ' || type_name AS description, true AS is_residential
FROM (
    SELECT row_seq, CASE property_type
        WHEN 'Co-op' THEN 'Cooperative' WHEN 'TH' THEN 'Townhouse' WHEN 'Condo' THEN 'Condominium'
        WHEN 'SFH' THEN 'Single Family Home' ELSE property_type END AS type_name
    FROM ${feed_rows} WHERE property_type <> ''
)
GROUP BY type_name
