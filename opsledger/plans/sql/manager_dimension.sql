-- Expected result of the manager_dimension job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH managers AS (
    SELECT substring(md5(concat_ws('|', coalesce(length(CAST(name AS VARCHAR))::VARCHAR || ':' || CAST(name AS VARCHAR), '~'), coalesce(length(CAST(phone AS VARCHAR))::VARCHAR || ':' || CAST(phone AS VARCHAR), '~'))), 1, 8) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(name AS VARCHAR))::VARCHAR || ':' || CAST(name AS VARCHAR), '~'), coalesce(length(CAST(phone AS VARCHAR))::VARCHAR || ':' || CAST(phone AS VARCHAR), '~'))), 9, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(name AS VARCHAR))::VARCHAR || ':' || CAST(name AS VARCHAR), '~'), coalesce(length(CAST(phone AS VARCHAR))::VARCHAR || ':' || CAST(phone AS VARCHAR), '~'))), 13, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(name AS VARCHAR))::VARCHAR || ':' || CAST(name AS VARCHAR), '~'), coalesce(length(CAST(phone AS VARCHAR))::VARCHAR || ':' || CAST(phone AS VARCHAR), '~'))), 17, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(name AS VARCHAR))::VARCHAR || ':' || CAST(name AS VARCHAR), '~'), coalesce(length(CAST(phone AS VARCHAR))::VARCHAR || ':' || CAST(phone AS VARCHAR), '~'))), 21, 12) AS manager_id, name, phone
    FROM (SELECT DISTINCT manager AS name, manager_phone AS phone FROM cafe_reports WHERE type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')))
SELECT manager_id, name, phone FROM managers
