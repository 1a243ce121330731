-- Per report and active office, figures over every combination of a listing's leases and deals, weighted by its agent.
WITH staff AS (
    SELECT employee_id, office_id,
        (SELECT count(*) FROM client_accounts WHERE assigned_agent_id = employee_id) AS clients,
        (SELECT count(*) FROM appointments WHERE agent_id = employee_id) AS visits
    FROM employees WHERE employment_status = 'active'
), combinations AS (
    SELECT *, CAST(greatest(clients, 1) * greatest(visits, 1) AS DECIMAL(20, 0)) AS weight
    FROM (SELECT *, unnest(['performance', 'rating']) AS report FROM staff JOIN listings ON listing_agent_id = employee_id)
    LEFT JOIN ${counted_leases} USING (report, property_id)
    LEFT JOIN (SELECT property_id, transaction_id, status, closing_date FROM deals) USING (property_id)
)
SELECT *
FROM (SELECT office_id, office_name, city FROM offices WHERE is_active)
JOIN (
    SELECT office_id, count(*) AS people, CAST(sum(clients) AS BIGINT) AS clients, CAST(sum(visits) AS BIGINT) AS visits
    FROM staff GROUP BY ALL
) USING (office_id)
JOIN (
    SELECT office_id, report, count(DISTINCT property_id) AS homes, count(DISTINCT lease_id) AS lets,
        CAST({{rounded sum(weight * monthly_rent); sum(weight) FILTER (lease_id IS NOT NULL); 0}} AS BIGINT) AS rent,
        CAST({{rounded sum(weight * (closing_date - date_listed)); sum(weight) FILTER (closing_date IS NOT NULL); 0}}
             AS BIGINT) AS days,
        sum(IF(status = 'completed', weight, 0)) AS won, sum(weight) FILTER (transaction_id IS NOT NULL) AS tried
    FROM combinations GROUP BY office_id, report
) USING (office_id)
