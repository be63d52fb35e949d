-- Expected result of the letter_checksum job, stated independently of the Spark plan.
-- DuckDB SQL over the input tables, registered as views under their own names.
WITH per_doc AS (
    SELECT source,
           CASE WHEN text IS NULL OR length(text) = 0 THEN 'z'
                ELSE chr(CAST((list_sum(list_transform(string_split(text, ''), lambda c: unicode(c) - 96)) - 1) % 26 + 97
                              AS INTEGER)) END AS f
    FROM documents)
SELECT source, chr(CAST((sum(unicode(f) - 96) - 1) % 26 + 97 AS INTEGER)) AS letter
FROM per_doc GROUP BY source
