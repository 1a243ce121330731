SELECT office_id, office_name, city AS office_location, people AS total_staff, homes AS properties_managed,
    clients AS clients_served, rent AS avg_rental_price, visits AS appointments_handled,
    won AS successful_transactions, {{percent won; tried}} AS transaction_success_rate
FROM ${office_figures} WHERE report = 'performance' AND homes >= 3
