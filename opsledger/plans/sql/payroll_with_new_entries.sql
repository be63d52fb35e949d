-- Expected result of the payroll_with_new_entries job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH entries AS (SELECT DISTINCT * FROM work_entries),
judged AS (
    SELECT e.*,
           CASE WHEN p.is_active = false THEN 'Project closed'
                WHEN e.hours < 1 OR e.hours > 24 THEN 'Hours out of bounds' END AS message,
           CAST(timezone('UTC', e.submitted_at) AS DATE) AS today
    FROM entries e LEFT JOIN projects p ON p.id = e.project_id),
validated AS (
    SELECT entry_id, employee_id, project_id, work_date, hours,
           CASE WHEN message IS NULL THEN 'accepted' ELSE 'rejected' END AS status, message,
           CASE WHEN message IS NULL THEN
                coalesce(hours > 16, false) OR coalesce(work_date > today, false)
                OR coalesce(work_date < today - INTERVAL 7 DAY, false) END AS required_review
    FROM judged),
combined AS (
    SELECT DISTINCT id, employee_id, work_date, work_hours, required_review, is_paid FROM work_logs
    UNION ALL
    SELECT 'entry-' || entry_id, employee_id, work_date, hours, required_review, false
    FROM validated WHERE status = 'accepted'),
hours AS (
    SELECT employee_id, required_review, sum(work_hours) AS worked_hours
    FROM combined
    WHERE work_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-30' AND is_paid = false
    GROUP BY employee_id, required_review)
SELECT h.employee_id AS id, h.required_review, CAST(h.worked_hours AS BIGINT) AS worked_hours,
       CAST(e.rate * (CASE WHEN h.worked_hours > 160 THEN 160 ELSE h.worked_hours END)
            + e.rate * (CASE WHEN h.worked_hours > 160 THEN h.worked_hours - 160 ELSE 0 END) * 1.25
            AS DECIMAL(38,2)) AS salary
FROM hours h JOIN employees e ON e.id = h.employee_id
