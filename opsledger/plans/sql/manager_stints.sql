-- Expected result of the manager_stints job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH menus_latest AS (
    SELECT cafe_name, arg_max(menu, updated_at) AS menu FROM cafe_menus GROUP BY cafe_name),
venues AS (
    SELECT substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 1, 8) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 9, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 13, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 17, 4) || '-' || substring(md5(concat_ws('|', coalesce(length(CAST(v.name AS VARCHAR))::VARCHAR || ':' || CAST(v.name AS VARCHAR), '~'), coalesce(length(CAST(v.lon AS VARCHAR))::VARCHAR || ':' || CAST(v.lon AS VARCHAR), '~'), coalesce(length(CAST(v.lat AS VARCHAR))::VARCHAR || ':' || CAST(v.lat AS VARCHAR), '~'), coalesce(length(CAST(v.type AS VARCHAR))::VARCHAR || ':' || CAST(v.type AS VARCHAR), '~'))), 21, 12) AS venue_id, v.name, v.lon, v.lat, v.type, m.menu
    FROM (SELECT DISTINCT cafe_name AS name, longitude AS lon, latitude AS lat, type
          FROM cafe_reports WHERE type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')) v
    JOIN menus_latest m ON m.cafe_name = v.name),
daily AS (
    SELECT cafe_name, report_date, manager, manager_phone FROM cafe_reports
    WHERE type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria') AND cafe_name IN (SELECT name FROM venues)
    QUALIFY row_number() OVER (PARTITION BY cafe_name, report_date ORDER BY loaded_at DESC) = 1),
flagged AS (
    SELECT *, CASE WHEN lag(manager) OVER w IS NOT DISTINCT FROM manager
                    AND lag(manager_phone) OVER w IS NOT DISTINCT FROM manager_phone
                    AND lag(report_date) OVER w IS NOT NULL THEN 0 ELSE 1 END AS new_stint
    FROM daily WINDOW w AS (PARTITION BY cafe_name ORDER BY report_date)),
numbered AS (
    SELECT *, sum(new_stint) OVER (PARTITION BY cafe_name ORDER BY report_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stint
    FROM flagged)
SELECT cafe_name AS venue_name, manager AS manager_name, manager_phone,
       min(report_date) AS date_begin, max(report_date) AS date_end, CAST(count(*) AS BIGINT) AS report_days
FROM numbered GROUP BY cafe_name, stint, manager, manager_phone
