-- Expected result of the report_snapshot_compare job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH kept AS (
    SELECT * FROM cafe_reports WHERE type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria') AND (avg_check IS NULL OR avg_check >= 0)),
f AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY cafe_name ORDER BY report_date, loaded_at DESC) = 1),
l AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY cafe_name ORDER BY report_date DESC, loaded_at DESC) = 1)
SELECT cafe_name, 'avg_check' AS "column", CASE WHEN l.avg_check IS NULL OR f.avg_check IS NULL THEN NULL WHEN l.avg_check < f.avg_check THEN 'Less' WHEN l.avg_check > f.avg_check THEN 'Greater' ELSE 'Equal' END AS verdict FROM l JOIN f USING (cafe_name)
UNION ALL SELECT cafe_name, 'manager', CASE WHEN l.manager IS NULL OR f.manager IS NULL THEN NULL WHEN l.manager < f.manager THEN 'Less' WHEN l.manager > f.manager THEN 'Greater' ELSE 'Equal' END FROM l JOIN f USING (cafe_name)
UNION ALL SELECT cafe_name, 'report_date', CASE WHEN l.report_date IS NULL OR f.report_date IS NULL THEN NULL WHEN l.report_date < f.report_date THEN 'Less' WHEN l.report_date > f.report_date THEN 'Greater' ELSE 'Equal' END FROM l JOIN f USING (cafe_name)
UNION ALL SELECT cafe_name, 'loaded_at', CASE WHEN l.loaded_at IS NULL OR f.loaded_at IS NULL THEN NULL WHEN l.loaded_at < f.loaded_at THEN 'Less' WHEN l.loaded_at > f.loaded_at THEN 'Greater' ELSE 'Equal' END FROM l JOIN f USING (cafe_name)
