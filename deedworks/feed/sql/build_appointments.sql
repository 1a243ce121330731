WITH records AS (
    SELECT row_seq, mls_listing_number, listing_agent_email,
        generate_subscripts(string_split(appointment_history, ' | '), 1) AS place,
        unnest(string_split(appointment_history, ' | ')) AS record
    FROM ${typed_feed} WHERE buyer IS NOT NULL
), visits AS (
    SELECT *, list_transform(string_split({{trimmed record}}, ' - '), lambda part: {{trimmed part}}) AS parts FROM records
)
SELECT row_seq, CAST(place AS INTEGER) AS position, mls_listing_number AS mls_number, listing_agent_email AS agent_email,
    CAST(held_on AS TIMESTAMP) AS scheduled_datetime,
    IF(parts[2] = 'Final walkthrough', 'inspection', 'showing') AS appointment_type, 'completed' AS status,
    coalesce(parts[4], '') AS feedback, record AS notes
FROM (SELECT *, {{day parts[1]}} AS held_on FROM visits)
WHERE len(parts) >= 2 AND held_on IS NOT NULL
