SELECT IF(days <= 180, 'Short-term (≤6 months)', IF(days <= 365, 'Standard (6-12 months)', 'Long-term (>12 months)'))
        AS lease_term_category,
    count(*) AS lease_count, {{whole_mean days}} AS avg_duration_days, {{whole_mean monthly_rent}} AS avg_monthly_rent,
    {{whole_mean security_deposit}} AS avg_security_deposit,
    {{round_double avg(security_deposit / monthly_rent) FILTER (monthly_rent <> 0); 1}} AS deposit_to_rent_ratio,
    CAST(min(round(monthly_rent)) AS BIGINT) AS min_rent, CAST(max(round(monthly_rent)) AS BIGINT) AS max_rent
FROM (SELECT *, date_diff('day', lease_start_date, lease_end_date) AS days FROM leases)
WHERE lease_status IN ('active', 'expired') GROUP BY 1
