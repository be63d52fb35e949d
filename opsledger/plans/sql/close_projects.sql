-- Expected result of the close_projects job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH logs AS (SELECT DISTINCT * FROM work_logs),
reqs AS (SELECT DISTINCT * FROM close_requests),
judged AS (
    SELECT r.*, p.is_active, p.estimated_time,
           row_number() OVER (PARTITION BY r.project_id ORDER BY r.requested_at, r.request_id) = 1 AS is_first
    FROM reqs r LEFT JOIN projects p ON p.id = r.project_id),
closing AS (SELECT * FROM judged WHERE is_first AND coalesce(is_active, true)),
stats AS (SELECT project_id, sum(work_hours) AS logged, count(DISTINCT employee_id) AS workers
          FROM logs GROUP BY project_id),
bon AS (
    SELECT c.project_id, c.request_id, (3 * (c.estimated_time - s.logged)) // (4 * s.workers) AS b
    FROM closing c JOIN stats s USING (project_id))
SELECT 'bonus' AS kind, bon.request_id, bon.project_id, l.employee_id, DATE '2024-07-01' AS work_date,
       CAST(least(bon.b, 16) AS INTEGER) AS work_hours, CAST(NULL AS VARCHAR) AS message
FROM bon JOIN logs l USING (project_id) WHERE bon.b > 0
UNION ALL
SELECT 'reject', request_id, project_id, NULL, NULL, NULL, 'Project closed'
FROM judged WHERE NOT (is_first AND coalesce(is_active, true))
