-- Expected result of the manager_tenure_spans job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH menus_latest AS (
    SELECT cafe_name, arg_max(menu, updated_at) AS menu FROM cafe_menus GROUP BY cafe_name),
venues AS (
    SELECT substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 1, 8) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 9, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 13, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 17, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 21, 12) AS venue_id, v.name, v.lon, v.lat, v.type, m.menu
    FROM (SELECT DISTINCT cafe_name AS name, longitude AS lon, latitude AS lat, type
          FROM cafe_reports WHERE type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')) v
    JOIN menus_latest m ON m.cafe_name = v.name),
managers AS (
    SELECT substring(md5(concat_ws('|', coalesce(length(CAST(name AS VARCHAR))::VARCHAR || ':' || CAST(name AS VARCHAR), '~'), coalesce(length(CAST(phone AS VARCHAR))::VARCHAR || ':' || CAST(phone AS VARCHAR), '~'))), 1, 8) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(name AS VARCHAR))::VARCHAR || ':' || CAST(name AS VARCHAR), '~'), coalesce(length(CAST(phone AS VARCHAR))::VARCHAR || ':' || CAST(phone AS VARCHAR), '~'))), 9, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(name AS VARCHAR))::VARCHAR || ':' || CAST(name AS VARCHAR), '~'), coalesce(length(CAST(phone AS VARCHAR))::VARCHAR || ':' || CAST(phone AS VARCHAR), '~'))), 13, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(name AS VARCHAR))::VARCHAR || ':' || CAST(name AS VARCHAR), '~'), coalesce(length(CAST(phone AS VARCHAR))::VARCHAR || ':' || CAST(phone AS VARCHAR), '~'))), 17, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(name AS VARCHAR))::VARCHAR || ':' || CAST(name AS VARCHAR), '~'), coalesce(length(CAST(phone AS VARCHAR))::VARCHAR || ':' || CAST(phone AS VARCHAR), '~'))), 21, 12) AS manager_id, name, phone
    FROM (SELECT DISTINCT manager AS name, manager_phone AS phone FROM cafe_reports WHERE type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria'))),
spans AS (
    SELECT v.name AS venue_name, m.name AS manager_name, m.phone AS manager_phone,
           min(r.report_date) AS date_begin, max(r.report_date) AS date_end
    FROM cafe_reports r
    JOIN venues v ON v.name = r.cafe_name
    JOIN managers m ON m.name = r.manager
    WHERE r.type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
    GROUP BY v.venue_id, m.manager_id, v.name, m.name, m.phone)
SELECT * FROM spans
