-- Expected result of the approx_venue_managers job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
SELECT cafe_name, count(DISTINCT (manager, manager_phone)) AS managers
FROM cafe_reports WHERE type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria') GROUP BY cafe_name
