-- Expected result of the raw_column_completeness job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
SELECT 'car_sales_raw' AS table_name, 'id' AS column_name, CAST(((200 * count(id) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM car_sales_raw
UNION ALL SELECT 'car_sales_raw' AS table_name, 'auto' AS column_name, CAST(((200 * count(auto) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM car_sales_raw
UNION ALL SELECT 'car_sales_raw' AS table_name, 'gasoline_consumption' AS column_name, CAST(((200 * count(gasoline_consumption) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM car_sales_raw
UNION ALL SELECT 'car_sales_raw' AS table_name, 'price' AS column_name, CAST(((200 * count(price) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM car_sales_raw
UNION ALL SELECT 'car_sales_raw' AS table_name, 'date' AS column_name, CAST(((200 * count(date) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM car_sales_raw
UNION ALL SELECT 'car_sales_raw' AS table_name, 'person' AS column_name, CAST(((200 * count(person) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM car_sales_raw
UNION ALL SELECT 'car_sales_raw' AS table_name, 'phone' AS column_name, CAST(((200 * count(phone) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM car_sales_raw
UNION ALL SELECT 'car_sales_raw' AS table_name, 'discount' AS column_name, CAST(((200 * count(discount) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM car_sales_raw
UNION ALL SELECT 'car_sales_raw' AS table_name, 'brand_origin' AS column_name, CAST(((200 * count(brand_origin) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM car_sales_raw
UNION ALL SELECT 'cafe_reports' AS table_name, 'report_date' AS column_name, CAST(((200 * count(report_date) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM cafe_reports
UNION ALL SELECT 'cafe_reports' AS table_name, 'cafe_name' AS column_name, CAST(((200 * count(cafe_name) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM cafe_reports
UNION ALL SELECT 'cafe_reports' AS table_name, 'type' AS column_name, CAST(((200 * count(type) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM cafe_reports
UNION ALL SELECT 'cafe_reports' AS table_name, 'avg_check' AS column_name, CAST(((200 * count(avg_check) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM cafe_reports
UNION ALL SELECT 'cafe_reports' AS table_name, 'manager' AS column_name, CAST(((200 * count(manager) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM cafe_reports
UNION ALL SELECT 'cafe_reports' AS table_name, 'manager_phone' AS column_name, CAST(((200 * count(manager_phone) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM cafe_reports
UNION ALL SELECT 'cafe_reports' AS table_name, 'longitude' AS column_name, CAST(((200 * count(longitude) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM cafe_reports
UNION ALL SELECT 'cafe_reports' AS table_name, 'latitude' AS column_name, CAST(((200 * count(latitude) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM cafe_reports
UNION ALL SELECT 'cafe_reports' AS table_name, 'loaded_at' AS column_name, CAST(((200 * count(loaded_at) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM cafe_reports
UNION ALL SELECT 'work_logs' AS table_name, 'id' AS column_name, CAST(((200 * count(id) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_logs
UNION ALL SELECT 'work_logs' AS table_name, 'employee_id' AS column_name, CAST(((200 * count(employee_id) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_logs
UNION ALL SELECT 'work_logs' AS table_name, 'project_id' AS column_name, CAST(((200 * count(project_id) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_logs
UNION ALL SELECT 'work_logs' AS table_name, 'work_date' AS column_name, CAST(((200 * count(work_date) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_logs
UNION ALL SELECT 'work_logs' AS table_name, 'work_hours' AS column_name, CAST(((200 * count(work_hours) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_logs
UNION ALL SELECT 'work_logs' AS table_name, 'required_review' AS column_name, CAST(((200 * count(required_review) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_logs
UNION ALL SELECT 'work_logs' AS table_name, 'is_paid' AS column_name, CAST(((200 * count(is_paid) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_logs
UNION ALL SELECT 'work_logs' AS table_name, 'logged_at' AS column_name, CAST(((200 * count(logged_at) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_logs
UNION ALL SELECT 'work_entries' AS table_name, 'entry_id' AS column_name, CAST(((200 * count(entry_id) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_entries
UNION ALL SELECT 'work_entries' AS table_name, 'employee_id' AS column_name, CAST(((200 * count(employee_id) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_entries
UNION ALL SELECT 'work_entries' AS table_name, 'project_id' AS column_name, CAST(((200 * count(project_id) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_entries
UNION ALL SELECT 'work_entries' AS table_name, 'work_date' AS column_name, CAST(((200 * count(work_date) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_entries
UNION ALL SELECT 'work_entries' AS table_name, 'hours' AS column_name, CAST(((200 * count(hours) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_entries
UNION ALL SELECT 'work_entries' AS table_name, 'submitted_at' AS column_name, CAST(((200 * count(submitted_at) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01 AS DECIMAL(3,2)) AS share FROM work_entries
