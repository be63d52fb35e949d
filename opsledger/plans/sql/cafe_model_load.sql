-- Expected result of the cafe_model_load job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH menus_latest AS (
    SELECT cafe_name, arg_max(menu, updated_at) AS menu FROM cafe_menus GROUP BY cafe_name),
venues AS (
    SELECT substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 1, 8) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 9, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 13, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 17, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 21, 12) AS venue_id, v.name, v.lon, v.lat, v.type, m.menu
    FROM (SELECT DISTINCT cafe_name AS name, longitude AS lon, latitude AS lat, type
          FROM cafe_reports WHERE type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')) v
    JOIN menus_latest m ON m.cafe_name = v.name),
latest AS (
    SELECT cafe_name, report_date, avg_check FROM cafe_reports
    WHERE type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria') AND (avg_check IS NULL OR avg_check >= 0)
    QUALIFY row_number() OVER (PARTITION BY cafe_name, report_date ORDER BY loaded_at DESC) = 1),
sales AS (
    SELECT v.name, v.type, l.report_date AS sales_date, l.avg_check
    FROM latest l JOIN venues v ON v.name = l.cafe_name)
SELECT name, type, sales_date, avg_check FROM sales
