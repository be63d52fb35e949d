-- Expected result of the index_rates job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH stats AS (SELECT sum(rate) AS total, count(rate) AS n FROM employees),
indexed AS (
    SELECT s.id, s.name,
           CAST(CASE WHEN s.rate * st.n < st.total THEN (s.rate * 112 * 2 + 100) // 200
                     ELSE (s.rate * 110 * 2 + 100) // 200 END AS INTEGER) AS rate,
           s.hired_on
    FROM employees s, stats st)
SELECT * FROM indexed
