-- Expected result of the color_dimension job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH parsed AS (
    SELECT *,
           strpos(auto, ',') > 0 AS has_comma,
           split_part(auto, ' ', 1) AS brand,
           CASE WHEN strpos(auto, ',') > 0
                THEN substring(auto, strpos(auto, ' '), strpos(auto, ',') - strpos(auto, ' ')) END AS model,
           substring(auto, strpos(auto, ',') + 1) AS color,
           split_part(trim(person), ' ', 1) AS name,
           split_part(trim(person), ' ', 2) AS surname
    FROM car_sales_raw)
SELECT ('0x' || substring(md5(concat_ws('|', coalesce(length(CAST(color AS VARCHAR))::VARCHAR || ':' || CAST(color AS VARCHAR), '~'))), 1, 15))::BIGINT AS color_id, color FROM (SELECT DISTINCT color FROM parsed)
