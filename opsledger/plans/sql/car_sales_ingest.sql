-- Expected result of the car_sales_ingest job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
SELECT * FROM car_sales_raw
