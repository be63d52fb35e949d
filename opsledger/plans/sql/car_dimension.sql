-- Expected result of the car_dimension job, stated independently of the Spark plan.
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
SELECT ('0x' || substring(md5(concat_ws('|', coalesce(length(CAST(brand AS VARCHAR))::VARCHAR || ':' || CAST(brand AS VARCHAR), '~'), coalesce(length(CAST(model AS VARCHAR))::VARCHAR || ':' || CAST(model AS VARCHAR), '~'))), 1, 15))::BIGINT AS car_id, brand, model, gasoline_consumption, ('0x' || substring(md5(concat_ws('|', coalesce(length(CAST(brand_origin AS VARCHAR))::VARCHAR || ':' || CAST(brand_origin AS VARCHAR), '~'))), 1, 15))::BIGINT AS origin_id
FROM (SELECT DISTINCT brand, model, gasoline_consumption, brand_origin FROM parsed
      WHERE has_comma AND brand_origin IS NOT NULL)
