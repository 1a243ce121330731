SELECT employee_id, concat_ws(' ', first_name, last_name) AS agent_name, employees.phone, employees.email, office_name,
    portfolio.* EXCLUDE (employee_id), (SELECT count(*) FROM appointments WHERE agent_id = employee_id) AS total_appointments
FROM (
    SELECT listing_agent_id AS employee_id, count(DISTINCT property_id) AS rental_properties_managed,
        count(*) AS active_leases, {{whole_mean monthly_rent}} AS avg_rental_price,
        array_to_string(list_sort(list(DISTINCT coalesce(CAST(bedrooms AS VARCHAR), '') || '-bed')), ', ')
            AS property_types_managed
    FROM ${let_homes} WHERE current_status = 'rented' GROUP BY listing_agent_id
) AS portfolio
JOIN employees USING (employee_id) JOIN offices USING (office_id)
WHERE active_leases >= 3 AND employment_status = 'active'
