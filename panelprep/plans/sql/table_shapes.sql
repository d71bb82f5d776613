-- Rows and columns of each source table.
SELECT 'store_days' AS table_name, count(*) AS n_rows, CAST(9 AS INTEGER) AS n_cols FROM store_days
UNION ALL
SELECT 'horizon_days' AS table_name, count(*) AS n_rows, CAST(7 AS INTEGER) AS n_cols FROM horizon_days
UNION ALL
SELECT 'store_meta' AS table_name, count(*) AS n_rows, CAST(4 AS INTEGER) AS n_cols FROM store_meta
UNION ALL
SELECT 'feed_lines' AS table_name, count(*) AS n_rows, CAST(5 AS INTEGER) AS n_cols FROM feed_lines
