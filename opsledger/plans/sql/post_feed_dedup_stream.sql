-- Expected result of the post_feed_dedup_stream job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
SELECT DISTINCT post_id, created_at, author_id, received_at FROM posts
