-- Expected result of the menu_latest_upsert job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
SELECT cafe_name, arg_max(menu, updated_at) AS menu, max(updated_at) AS updated_at
FROM cafe_menus GROUP BY cafe_name
