SELECT row_seq, mls_listing_number AS mls_number, first_name, last_name,
    CASE WHEN f.lead_source IN ('Website', 'Referral', 'Social Media') THEN replace(lower(f.lead_source), ' ', '_')
        WHEN f.lead_source IN ('Walk-in', 'Open House') THEN 'walk_in'
        WHEN f.lead_source IN ('Direct Marketing', 'Direct Mail') THEN 'advertisement' ELSE 'other' END AS lead_source,
    IF(budget_max <> 0 AND budget_max < 50000, 'renting', 'buying') AS interest_type,
    budget_min, budget_max, 'converted' AS lead_status, notes
FROM ${feed_rows} AS f JOIN ${parse_client_info} USING (row_seq)
WHERE side = 'buyer' AND f.lead_source <> '' AND length(first_name) <= 50 AND length(last_name) <= 50
