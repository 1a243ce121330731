SELECT *, converted / decided AS conversion_rate,
    conversion_rate / nullif(sum(converted) OVER () / sum(decided) OVER (), 0) AS lift
FROM (
    SELECT lead_source, interest_type,
        CASE WHEN budget_max IS NULL THEN 'unknown' WHEN budget_max < 50000 THEN 'under_50k'
            WHEN budget_max < 300000 THEN 'under_300k' WHEN budget_max < 500000 THEN 'under_500k'
            WHEN budget_max < 750000 THEN 'under_750k' ELSE 'over_750k' END AS budget_band,
        count(*) AS decided, count(*) FILTER (lead_status = 'converted') AS converted
    FROM leads WHERE lead_status IN ('converted', 'closed_lost') GROUP BY ALL
)
