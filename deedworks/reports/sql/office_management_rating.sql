SELECT office_id, office_name, city, people AS total_agents, homes AS properties_managed, lets AS active_leases,
    clients AS clients_served, rent AS avg_rent_managed, won AS successful_transactions, visits AS appointments_handled,
    days AS avg_days_to_complete, homes // people AS properties_per_agent, {{percent won; homes}} AS success_rate,
    IF(won >= 0.8 * homes, 'Excellent Performance', IF(won >= 0.6 * homes, 'Good Performance', 'Average Performance'))
        AS performance_rating
FROM ${office_figures} WHERE report = 'rating' AND homes >= 5
