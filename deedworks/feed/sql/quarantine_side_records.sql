SELECT row_seq, record_type, transaction_id AS transaction_code
FROM (
    SELECT row_seq, 'commission' AS record_type FROM ${typed_feed}
    WHERE is_deal AND commission_total <> '' AND (total >= 0 AND total < 100000000) IS NOT TRUE
    UNION ALL
    SELECT row_seq, 'documents' FROM ${typed_feed}
    WHERE is_deal AND list_max(list_transform({{items documents_required}}, lambda name: length(name))) > 200
    UNION ALL
    SELECT row_seq, 'lead' FROM ${feed_rows} JOIN ${parse_client_info} USING (row_seq)
    WHERE side = 'buyer' AND lead_source <> '' AND (length(first_name) > 50 OR length(last_name) > 50)
    UNION ALL
    SELECT row_seq, 'lease' FROM ${feed_rows} ANTI JOIN ${valid_lease_offers} USING (row_seq)
    WHERE transaction_type = 'rental' AND monthly_rent <> ''
    UNION ALL
    SELECT row_seq, 'campaign' FROM ${feed_rows} ANTI JOIN ${build_campaigns} USING (row_seq)
    WHERE campaign_type <> '' AND marketing_spend <> ''
) JOIN ${feed_rows} USING (row_seq)
