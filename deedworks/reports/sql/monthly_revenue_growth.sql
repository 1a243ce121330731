WITH income AS (
    SELECT closing_date AS earned_on, transaction_amount AS amount, true AS from_sale FROM deals WHERE transaction_type = 'sale'
    UNION ALL
    SELECT payment_date, amount, false FROM lease_payments SEMI JOIN leases USING (lease_id) WHERE payment_type = 'rent'
), months AS (
    SELECT CAST(date_trunc('month', earned_on) AS DATE) AS month,
        CAST(sum(IF(from_sale, amount, 0)) AS DECIMAL(22, 2)) AS sale_revenue,
        CAST(sum(IF(from_sale, 0, amount)) AS DECIMAL(22, 2)) AS rental_income,
        CAST(sum(amount) AS DECIMAL(22, 2)) AS total_revenue
    FROM income WHERE earned_on >= DATE '2024-10-01' GROUP BY 1
)
SELECT *, {{percent total_revenue - prev_month_revenue; prev_month_revenue}} AS mom_growth_pct
FROM (SELECT *, lag(total_revenue) OVER (ORDER BY month) AS prev_month_revenue FROM months)
