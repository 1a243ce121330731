SELECT row_seq, title AS campaign_name,
    CASE WHEN word IN ('social_media', 'social_media_campaign') THEN 'social_media'
        WHEN word IN ('print', 'print_advertising') THEN 'print' WHEN word IN ('email', 'email_campaign') THEN 'email'
        WHEN word IN ('open_house', 'community_event') THEN 'open_house' WHEN word = 'direct_mail' THEN word
        ELSE 'online' END AS campaign_type,
    listed_on AS start_date, CAST(spend AS DECIMAL(8, 2)) AS budget, CAST(spend AS DECIMAL(8, 2)) AS actual_cost,
    'completed' AS status, 0 AS leads_generated
FROM (
    SELECT *, campaign_type || ' - ' || mls_listing_number AS title, replace(lower(campaign_type), ' ', '_') AS word
    FROM ${typed_feed} WHERE campaign_type <> '' AND mls_listing_number <> '' AND marketing_spend <> ''
)
WHERE listed_on IS NOT NULL AND length(title) <= 100 AND coalesce(abs(spend), 0) < 1000000
