WITH names AS (
    SELECT office_name, first_row, stored.office_id, coalesce(stored.office_code, {{office_code office_name}}) AS code
    FROM (SELECT listing_office_name AS office_name, min(row_seq) AS first_row FROM ${feed_rows}
          WHERE listing_office_name <> '' GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT ON (office_name) * FROM offices ORDER BY office_id) AS stored USING (office_name)
), judged AS (
    SELECT *, CASE
        WHEN office_id IS NOT NULL THEN 'found'
        WHEN lower(code) IN (SELECT lower(office_code) FROM offices) THEN 'refused'
        WHEN EXISTS (SELECT 1 FROM names AS rival WHERE rival.office_id IS NULL AND rival.first_row < own.first_row
                     AND lower(rival.code) = lower(own.code)) THEN 'refused'
        ELSE 'inserted' END AS action
    FROM names AS own
)
SELECT office_name, action, code AS office_code,
    IF(action = 'inserted',
       (SELECT coalesce(max(office_id), 0) FROM offices) + row_number() OVER (PARTITION BY action ORDER BY first_row),
       office_id) AS office_id
FROM judged
