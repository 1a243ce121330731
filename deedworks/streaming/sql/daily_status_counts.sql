SELECT CAST(changed_at AS DATE) AS change_day, IF(transaction_id IS NULL, 'lead', 'deal') AS entity, new_status,
    count(*) AS updates, count(*) FILTER (received_at - changed_at > INTERVAL 24 HOUR) AS late_updates
FROM (SELECT DISTINCT * FROM status_updates) GROUP BY ALL
