-- Expected result of the cafe_report_quarantine job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
SELECT cafe_name, report_date, loaded_at, reason FROM (
    SELECT cafe_name, report_date, loaded_at,
           CASE WHEN type NOT IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria') THEN 'invalid type'
                WHEN avg_check < 0 THEN 'negative check'
                WHEN cafe_name NOT IN (SELECT cafe_name FROM cafe_menus) THEN 'no menu' END AS reason
    FROM cafe_reports)
WHERE reason IS NOT NULL
