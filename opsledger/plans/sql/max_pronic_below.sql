-- Expected result of the max_pronic_below job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH RECURSIVE steps(project_id, bound, k, v) AS (
    SELECT id, estimated_time, CAST(0 AS BIGINT), CAST(0 AS BIGINT) FROM projects WHERE estimated_time > 0
    UNION ALL
    SELECT project_id, bound, k + 1, (k + 1) * (k + 2) FROM steps WHERE (k + 1) * (k + 2) < bound)
SELECT p.id AS project_id, p.estimated_time, CAST(coalesce(max(s.v), 0) AS BIGINT) AS max_value
FROM projects p LEFT JOIN steps s ON s.project_id = p.id
GROUP BY p.id, p.estimated_time
