WITH slots AS (
    SELECT appointment_id AS id, agent_id, scheduled_datetime AS starts,
        scheduled_datetime + to_minutes(coalesce(duration_minutes, 60)) AS ends
    FROM appointments WHERE status IS DISTINCT FROM 'cancelled' AND coalesce(duration_minutes, 60) BETWEEN 1 AND 480
)
SELECT DISTINCT ON (later.id) later.id AS appointment_id, agent_id, earlier.id AS earlier_appointment_id,
    date_sub('minute', later.starts, least(earlier.ends, later.ends)) AS overlap_minutes
FROM slots AS later JOIN slots AS earlier USING (agent_id)
WHERE (earlier.starts, earlier.id) < (later.starts, later.id) AND earlier.ends > later.starts
ORDER BY earlier.ends DESC, earlier.id DESC
