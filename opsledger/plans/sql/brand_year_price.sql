-- Expected result of the brand_year_price job, stated independently of the Spark plan.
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
    SELECT name, surname, phone FROM parsed GROUP BY name, surname, phone HAVING count(*) = 1),
car AS (
    SELECT brand, model, min(brand_origin) AS origin FROM parsed
    WHERE has_comma AND brand_origin IS NOT NULL GROUP BY brand, model),
purchases AS (
    SELECT p.id AS purchase_id, ('0x' || substring(md5(concat_ws('|', coalesce(length(CAST(p.brand AS VARCHAR))::VARCHAR || ':' || CAST(p.brand AS VARCHAR), '~'), coalesce(length(CAST(p.model AS VARCHAR))::VARCHAR || ':' || CAST(p.model AS VARCHAR), '~'))), 1, 15))::BIGINT AS car_id,
           ('0x' || substring(md5(concat_ws('|', coalesce(length(CAST(p.name AS VARCHAR))::VARCHAR || ':' || CAST(p.name AS VARCHAR), '~'), coalesce(length(CAST(p.surname AS VARCHAR))::VARCHAR || ':' || CAST(p.surname AS VARCHAR), '~'), coalesce(length(CAST(p.phone AS VARCHAR))::VARCHAR || ':' || CAST(p.phone AS VARCHAR), '~'))), 1, 15))::BIGINT AS buyer_id, ('0x' || substring(md5(concat_ws('|', coalesce(length(CAST(p.color AS VARCHAR))::VARCHAR || ':' || CAST(p.color AS VARCHAR), '~'))), 1, 15))::BIGINT AS color_id,
           p.date, CAST(round(p.price, 2) AS DECIMAL(9,2)) AS price, p.discount,
           p.brand, p.model, p.color, p.name, p.surname, p.phone, c.origin
    FROM parsed p JOIN single s ON p.name = s.name AND p.surname = s.surname AND p.phone = s.phone
         JOIN car c ON p.brand = c.brand AND p.model = c.model
    WHERE p.has_comma AND p.person = p.name || ' ' || p.surname)
SELECT brand, CAST(year(date) AS INTEGER) AS year,
       CAST(CASE WHEN count(price) > 0 THEN ((2 * sum(CAST(price * 100 AS HUGEINT)) + count(price)) // (2 * count(price)))::DECIMAL(38,0) * 0.01 END AS DECIMAL(11,2)) AS avg_price
FROM purchases GROUP BY brand, year(date)
