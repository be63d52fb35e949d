-- Expected result of the consumption_completeness job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
SELECT CAST(((200 * count(gasoline_consumption) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01
            AS DECIMAL(3,2)) AS share
FROM car_sales_raw
