-- Expected result of the origin_dimension job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
SELECT ('0x' || substring(md5(concat_ws('|', coalesce(length(CAST(origin AS VARCHAR))::VARCHAR || ':' || CAST(origin AS VARCHAR), '~'))), 1, 15))::BIGINT AS origin_id, origin
FROM (SELECT DISTINCT brand_origin AS origin FROM car_sales_raw)
