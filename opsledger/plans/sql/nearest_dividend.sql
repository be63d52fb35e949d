-- Expected result of the nearest_dividend job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
SELECT client_id,
       coalesce(min(dividend_time) FILTER (WHERE dividend_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
                max(dividend_time) FILTER (WHERE dividend_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
                TIMESTAMPTZ '1970-01-01 00:00:00+00') AS dividend_time
FROM dividends GROUP BY client_id
