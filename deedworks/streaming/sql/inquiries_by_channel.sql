SELECT CAST(created_at AS DATE) - back AS window_start, lead_source, count(*) AS inquiries,
    count(property_id) AS listing_inquiries, count(*) FILTER (lead_status = 'converted') AS converted
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS back FROM leads WHERE created_at IS NOT NULL) GROUP BY ALL
