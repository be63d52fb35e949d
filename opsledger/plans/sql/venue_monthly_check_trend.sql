-- Expected result of the venue_monthly_check_trend job, stated independently of the Spark plan.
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
    FROM latest l JOIN venues v ON v.name = l.cafe_name),
monthly AS (
    SELECT name, type, CAST(date_trunc('month', sales_date) AS DATE) AS month_start,
           sum(avg_check) AS s, count(avg_check) AS c, count(*) AS days
    FROM sales GROUP BY name, type, date_trunc('month', sales_date)),
idx AS (SELECT *, year(month_start) * 12 + month(month_start) AS m,
               CASE WHEN c > 0 THEN (2 * CAST(s * 100 AS HUGEINT) * 10000000000 + c) // (2 * c) END AS mean12
        FROM monthly),
rolled AS (
    SELECT a.name, a.type, a.month_start, a.s, a.c, a.days,
           sum(b.mean12) AS total12, count(b.mean12) AS k
    FROM idx a JOIN idx b ON a.name = b.name AND a.type = b.type AND b.m BETWEEN a.m - 2 AND a.m
    GROUP BY a.name, a.type, a.month_start, a.s, a.c, a.days),
r12 AS (SELECT *, CASE WHEN k > 0 THEN (2 * total12 + k) // (2 * k) END AS rolling12 FROM rolled)
SELECT name, type, month_start,
       CAST(CASE WHEN c > 0 THEN ((2 * CAST(s * 100 AS HUGEINT) + c) // (2 * c))::DECIMAL(38,0) * 0.01 END AS DECIMAL(18,2)) AS avg_check,
       CAST(days AS BIGINT) AS days,
       CAST(((2 * rolling12 + 10000000000) // 20000000000)::DECIMAL(38,0) * 0.01 AS DECIMAL(18,2)) AS rolling_3m_avg
FROM r12
