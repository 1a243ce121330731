SELECT lead_id, CAST(row_number() OVER (PARTITION BY lead_id ORDER BY date_listed DESC, home.property_id) AS INTEGER) AS rank,
    home.property_id, list_price, count(*) OVER (PARTITION BY lead_id) AS matches
FROM (
    SELECT *, coalesce(lower(trim(preferred_location, ' ')), '') AS place FROM leads
    WHERE interest_type = 'buying' AND lead_status IN ('new', 'contacted', 'qualified')
)
JOIN listings AS home
    ON list_price BETWEEN coalesce(budget_min, 0) AND coalesce(budget_max, list_price)
    AND place IN ('', lower(trim(city, ' ')))
WHERE current_status = 'active' AND list_price > 0
QUALIFY rank <= 5
