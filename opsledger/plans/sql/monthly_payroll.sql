-- Expected result of the monthly_payroll job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH logs AS (SELECT DISTINCT * FROM work_logs),
hours AS (
    SELECT employee_id, required_review, sum(work_hours) AS worked_hours
    FROM logs
    WHERE work_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30' AND is_paid = false
    GROUP BY employee_id, required_review)
SELECT h.employee_id AS id, h.required_review, CAST(h.worked_hours AS BIGINT) AS worked_hours,
       CAST(e.rate * (CASE WHEN h.worked_hours > 160 THEN 160 ELSE h.worked_hours END)
            + e.rate * (CASE WHEN h.worked_hours > 160 THEN h.worked_hours - 160 ELSE 0 END) * 1.25
            AS DECIMAL(38,2)) AS salary
FROM hours h JOIN employees e ON e.id = h.employee_id
