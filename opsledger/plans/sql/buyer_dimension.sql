-- Expected result of the buyer_dimension job, stated independently of the Spark plan.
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
    FROM car_sales_raw),
single AS (
    SELECT name, surname, phone FROM parsed GROUP BY name, surname, phone HAVING count(*) = 1)
SELECT ('0x' || substring(md5(concat_ws('|', coalesce(length(CAST(name AS VARCHAR))::VARCHAR || ':' || CAST(name AS VARCHAR), '~'), coalesce(length(CAST(surname AS VARCHAR))::VARCHAR || ':' || CAST(surname AS VARCHAR), '~'), coalesce(length(CAST(phone AS VARCHAR))::VARCHAR || ':' || CAST(phone AS VARCHAR), '~'))), 1, 15))::BIGINT AS buyer_id, name, surname, phone FROM single
