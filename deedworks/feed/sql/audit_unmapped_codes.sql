SELECT field, raw_value, coalesce(fallback, raw_value) AS stored_as, count(*) AS row_count, min(row_seq) AS first_row_seq
FROM (SELECT row_seq, status_current, payout_status, property_type, lead_source, campaign_type FROM ${feed_rows})
UNPIVOT (raw_value FOR field IN (status_current, payout_status, property_type, lead_source, campaign_type))
JOIN (VALUES
    ('status_current', 'active', ['SOLD', 'RENTED', 'ACTIVE', 'PENDING']),
    ('payout_status', 'pending', ['Pending', 'PAID', 'Approved']),
    ('property_type', NULL, ['Co-op', 'TH', 'Condo', 'SFH']),
    ('lead_source', 'other',
     ['Website', 'Social Media', 'Referral', 'Walk-in', 'Open House', 'Direct Marketing', 'Direct Mail']),
    ('campaign_type', 'online',
     ['online', 'online_marketing', 'social_media', 'social_media_campaign', 'print', 'print_advertising', 'email',
      'email_campaign', 'direct_mail', 'community_event', 'open_house'])
) AS maps (field, fallback, known) USING (field)
WHERE raw_value <> ''
    AND NOT list_contains(known, IF(field = 'campaign_type', replace(lower(raw_value), ' ', '_'), raw_value))
GROUP BY ALL
