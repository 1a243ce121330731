SELECT *, {{percent converted; total_leads}} AS conversion_rate_pct
FROM (
    SELECT lead_source, count(*) AS total_leads, count(*) FILTER (lead_status = 'contacted') AS contacted,
        count(*) FILTER (lead_status = 'qualified') AS qualified, count(*) FILTER (lead_status = 'converted') AS converted
    FROM leads WHERE year(created_at) >= 2025 GROUP BY ALL
)
