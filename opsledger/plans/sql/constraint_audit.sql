-- Expected result of the constraint_audit job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH logs_raw AS (SELECT * FROM work_logs),
dup_ids AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) n FROM car_sales_raw WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)),
dup_days AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) n FROM cafe_reports WHERE cafe_name IS NOT NULL AND report_date IS NOT NULL GROUP BY cafe_name, report_date HAVING count(*) > 1)),
dup_menus AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) n FROM cafe_menus WHERE cafe_name IS NOT NULL GROUP BY cafe_name HAVING count(*) > 1)),
dup_logs AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT count(*) n FROM work_logs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
SELECT 'car_sales_raw' AS table_name, 'id_unique' AS rule, CAST((SELECT v FROM dup_ids) AS BIGINT) AS violations
UNION ALL SELECT 'car_sales_raw', 'auto_has_comma', (SELECT count(*) FROM car_sales_raw WHERE strpos(auto, ',') = 0)
UNION ALL SELECT 'cafe_reports', 'day_unique', (SELECT v FROM dup_days)
UNION ALL SELECT 'cafe_reports', 'type_domain', (SELECT count(*) FROM cafe_reports WHERE type NOT IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria'))
UNION ALL SELECT 'cafe_reports', 'check_nonnegative', (SELECT count(*) FROM cafe_reports WHERE avg_check < 0)
UNION ALL SELECT 'cafe_menus', 'name_unique', (SELECT v FROM dup_menus)
UNION ALL SELECT 'work_logs', 'id_unique', (SELECT v FROM dup_logs)
UNION ALL SELECT 'work_logs', 'employee_fk', (SELECT count(*) FROM work_logs WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL))
UNION ALL SELECT 'work_logs', 'project_fk', (SELECT count(*) FROM work_logs WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM projects WHERE id IS NOT NULL))
UNION ALL SELECT 'work_logs', 'hours_range', (SELECT count(*) FROM work_logs WHERE work_hours < 1 OR work_hours > 24)
UNION ALL SELECT 'work_entries', 'employee_not_null', (SELECT count(*) FROM work_entries WHERE employee_id IS NULL)
UNION ALL SELECT 'projects', 'active_not_null', (SELECT count(*) FROM projects WHERE is_active IS NULL)
