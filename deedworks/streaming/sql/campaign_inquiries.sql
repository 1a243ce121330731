SELECT campaign_id, lead_id, campaign_type, lead_source, CAST(asked_on - start_date AS INTEGER) AS days_after_start
FROM campaigns JOIN (SELECT *, CAST(created_at AS DATE) AS asked_on FROM leads) USING (property_id)
WHERE asked_on >= start_date AND asked_on <= coalesce(end_date, DATE '2025-10-01')
