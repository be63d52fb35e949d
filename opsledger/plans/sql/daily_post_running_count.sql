-- Expected result of the daily_post_running_count job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH daily AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS dt, count(DISTINCT post_id) AS cnt
    FROM posts GROUP BY 1)
SELECT dt, cnt, CAST(sum(cnt) OVER (ORDER BY dt NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                    AS BIGINT) AS running_cnt
FROM daily
