SELECT row_seq, CASE
    WHEN coalesce(listing_office_name, '') = '' THEN 'office'
    WHEN coalesce(listing_agent_email, '') = '' OR rate < 0 OR rate > 15
        OR (selling_agent_name <> '' AND coalesce(selling_agent_email, '') = '') THEN 'agent'
    WHEN coalesce(mls_listing_number, '') = '' OR coalesce(property_type, '') = ''
        OR coalesce(asking, 0) <= 0 OR listed_on IS NULL THEN 'property'
    WHEN (length(address) <= 200 AND length(city) <= 50 AND length(state) <= 2 AND length(zip_code) <= 10)
        IS NOT TRUE THEN 'address'
    WHEN list_max(list_transform({{items property_features_list}}, lambda name: length(name))) > 100 THEN 'feature'
    WHEN price <> 0 AND (NOT is_deal OR offered < 0 OR buyer IS NULL OR seller IS NULL) THEN 'deal'
END AS reject_reason
FROM ${typed_feed} JOIN ${parse_addresses} USING (row_seq)
