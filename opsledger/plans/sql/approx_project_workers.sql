-- Expected result of the approx_project_workers job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
SELECT project_id, count(DISTINCT employee_id) AS workers FROM work_logs GROUP BY project_id
