-- Every employee with themselves and everyone above them.
WITH RECURSIVE upward (employee_id, superior_id) AS (
    SELECT employee_id, employee_id FROM employees
    UNION
    SELECT upward.employee_id, manager_id FROM upward JOIN employees ON employees.employee_id = superior_id
    WHERE manager_id IN (SELECT employee_id FROM employees)
)
SELECT * FROM upward
