SELECT employee_id, coalesce(max(ending), 'ring') AS outcome, max(superior_id) FILTER (ending IS NOT NULL) AS top_id,
    CAST(IF(count(ending) = 0, NULL, count(*) - 1) AS INTEGER) AS depth
FROM ${superiors}
LEFT JOIN (
    SELECT employee_id AS superior_id, IF(manager_id IS NULL, 'top', 'broken') AS ending FROM employees
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT employee_id FROM employees)
) USING (superior_id)
GROUP BY employee_id
