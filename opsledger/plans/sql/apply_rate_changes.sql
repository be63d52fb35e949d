-- Expected result of the apply_rate_changes job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH changes AS (
    SELECT request_id, requested_at, CAST(i AS INTEGER) AS position,
           json_extract_string(payload, '$[' || i || '].employee_id') AS employee_id,
           CAST(json_extract_string(payload, '$[' || i || '].rate_change') AS DECIMAL(12,4)) AS rate_change
    FROM rate_requests, range(CAST(json_array_length(payload) AS BIGINT)) t(i)
    WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'),
numbered AS (
    SELECT e.id AS employee_id, c.request_id, c.position, c.requested_at, c.rate_change,
           row_number() OVER (PARTITION BY e.id ORDER BY c.requested_at, c.request_id, c.position) AS rn
    FROM changes c JOIN employees e ON lower(e.id) = lower(c.employee_id)),
folded AS (
    WITH RECURSIVE f(employee_id, rn, rate, request_id, position, requested_at) AS (
        SELECT id, 0, CAST(rate AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS INTEGER),
               CAST(NULL AS TIMESTAMPTZ) FROM employees
        UNION ALL
        SELECT f.employee_id, n.rn,
               CASE WHEN f.rate IS NULL OR n.rate_change IS NULL THEN NULL
                    WHEN (1000000 + CAST(n.rate_change * 10000 AS BIGINT)) * f.rate < 500000000 THEN 500
                    ELSE ((1000000 + CAST(n.rate_change * 10000 AS BIGINT)) * f.rate + 500000) // 1000000
               END,
               n.request_id, n.position, n.requested_at
        FROM f JOIN numbered n ON n.employee_id = f.employee_id AND n.rn = f.rn + 1)
    SELECT * FROM f),
written AS (
    SELECT request_id, position, employee_id, CAST(rate AS INTEGER) AS rate,
           CAST(timezone('UTC', requested_at) AS DATE) AS from_date
    FROM folded WHERE rn > 0),
staff AS (
    SELECT e.id, e.name, CAST(f.rate AS INTEGER) AS rate, e.hired_on
    FROM employees e JOIN folded f ON f.employee_id = e.id
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY f.rn DESC) = 1)
SELECT * FROM staff
