-- Expected result of the rate_history_backfill job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
SELECT id AS employee_id, rate, DATE '2020-12-26' AS from_date FROM employees
