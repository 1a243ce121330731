WITH speeds AS (
    SELECT office_id, office_name, sum(closing_date - offer_date) AS days, count(*) AS n
    FROM ${sales_of_homes} JOIN offices ON office_id = listing_office_id WHERE closing_date IS NOT NULL GROUP BY ALL
)
SELECT CAST(1 + (SELECT count(*) FROM speeds AS rival WHERE rival.days * own.n < own.days * rival.n) AS INTEGER)
        AS closing_rank,
    office_id, office_name, days / n AS avg_days_to_close, n AS total_sales
FROM speeds AS own
