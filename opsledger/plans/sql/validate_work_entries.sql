-- Expected result of the validate_work_entries job, stated independently of the Spark plan.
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
    FROM judged)
SELECT entry_id, status, message, required_review FROM validated
