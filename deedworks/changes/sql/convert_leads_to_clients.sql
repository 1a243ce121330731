SELECT email, lead_id, full_name, phone, assigned_agent_id, 'individual' AS client_type,
    'Converted from lead ID: ' || lead_id AS notes
FROM ${first_conversions}
