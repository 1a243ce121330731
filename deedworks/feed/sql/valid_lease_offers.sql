-- The rental deal rows whose lease could be stored.
SELECT *
FROM (
    SELECT *, coalesce(stated_start, closing_on, DATE '2025-10-01') AS starts,
        IF(stated_start IS NULL, starts + 365, stated_end) AS ends
    FROM (
        SELECT *, IF(len(span) = 2, {{day span[1]}}, NULL) AS stated_start, {{day span[2]}} AS stated_end
        FROM (SELECT *, string_split(lease_start_end, ' - ') AS span FROM ${typed_feed})
    )
)
WHERE is_deal AND transaction_type = 'rental' AND ends > starts
    AND rent > 0 AND deposit >= 0 AND rent < 1000000 AND deposit < 1000000
