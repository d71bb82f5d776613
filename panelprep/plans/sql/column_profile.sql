-- Position, name, Spark type and non-null count of every column (NaN counts as missing).
SELECT 'store_days' AS table_name, CAST(1 AS INTEGER) AS position, 'store_id' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT store_id IS NULL) AS BIGINT) AS non_null FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, CAST(2 AS INTEGER) AS position, 'date' AS column_name, 'date' AS data_type, CAST(count(*) FILTER (WHERE NOT date IS NULL) AS BIGINT) AS non_null FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, CAST(3 AS INTEGER) AS position, 'sales' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT sales IS NULL) AS BIGINT) AS non_null FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, CAST(4 AS INTEGER) AS position, 'customers' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT customers IS NULL) AS BIGINT) AS non_null FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, CAST(5 AS INTEGER) AS position, 'open' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE NOT open IS NULL) AS BIGINT) AS non_null FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, CAST(6 AS INTEGER) AS position, 'promo' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE NOT promo IS NULL) AS BIGINT) AS non_null FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, CAST(7 AS INTEGER) AS position, 'state_holiday' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT state_holiday IS NULL) AS BIGINT) AS non_null FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, CAST(8 AS INTEGER) AS position, 'school_holiday' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE NOT school_holiday IS NULL) AS BIGINT) AS non_null FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, CAST(9 AS INTEGER) AS position, 'loaded_at' AS column_name, 'timestamp' AS data_type, CAST(count(*) FILTER (WHERE NOT loaded_at IS NULL) AS BIGINT) AS non_null FROM store_days
UNION ALL
SELECT 'horizon_days' AS table_name, CAST(1 AS INTEGER) AS position, 'store_id' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT store_id IS NULL) AS BIGINT) AS non_null FROM horizon_days
UNION ALL
SELECT 'horizon_days' AS table_name, CAST(2 AS INTEGER) AS position, 'date' AS column_name, 'date' AS data_type, CAST(count(*) FILTER (WHERE NOT date IS NULL) AS BIGINT) AS non_null FROM horizon_days
UNION ALL
SELECT 'horizon_days' AS table_name, CAST(3 AS INTEGER) AS position, 'customers' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT customers IS NULL) AS BIGINT) AS non_null FROM horizon_days
UNION ALL
SELECT 'horizon_days' AS table_name, CAST(4 AS INTEGER) AS position, 'open' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE NOT open IS NULL) AS BIGINT) AS non_null FROM horizon_days
UNION ALL
SELECT 'horizon_days' AS table_name, CAST(5 AS INTEGER) AS position, 'promo' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE NOT promo IS NULL) AS BIGINT) AS non_null FROM horizon_days
UNION ALL
SELECT 'horizon_days' AS table_name, CAST(6 AS INTEGER) AS position, 'state_holiday' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT state_holiday IS NULL) AS BIGINT) AS non_null FROM horizon_days
UNION ALL
SELECT 'horizon_days' AS table_name, CAST(7 AS INTEGER) AS position, 'school_holiday' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE NOT school_holiday IS NULL) AS BIGINT) AS non_null FROM horizon_days
UNION ALL
SELECT 'store_meta' AS table_name, CAST(1 AS INTEGER) AS position, 'store_id' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT store_id IS NULL) AS BIGINT) AS non_null FROM store_meta
UNION ALL
SELECT 'store_meta' AS table_name, CAST(2 AS INTEGER) AS position, 'store_type' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT store_type IS NULL) AS BIGINT) AS non_null FROM store_meta
UNION ALL
SELECT 'store_meta' AS table_name, CAST(3 AS INTEGER) AS position, 'assortment' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT assortment IS NULL) AS BIGINT) AS non_null FROM store_meta
UNION ALL
SELECT 'store_meta' AS table_name, CAST(4 AS INTEGER) AS position, 'competition_distance' AS column_name, 'double' AS data_type, CAST(count(*) FILTER (WHERE NOT (competition_distance IS NULL OR isnan(competition_distance))) AS BIGINT) AS non_null FROM store_meta
UNION ALL
SELECT 'feed_lines' AS table_name, CAST(1 AS INTEGER) AS position, 'line_id' AS column_name, 'bigint' AS data_type, CAST(count(*) FILTER (WHERE NOT line_id IS NULL) AS BIGINT) AS non_null FROM feed_lines
UNION ALL
SELECT 'feed_lines' AS table_name, CAST(2 AS INTEGER) AS position, 'file_name' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT file_name IS NULL) AS BIGINT) AS non_null FROM feed_lines
UNION ALL
SELECT 'feed_lines' AS table_name, CAST(3 AS INTEGER) AS position, 'line_no' AS column_name, 'int' AS data_type, CAST(count(*) FILTER (WHERE NOT line_no IS NULL) AS BIGINT) AS non_null FROM feed_lines
UNION ALL
SELECT 'feed_lines' AS table_name, CAST(4 AS INTEGER) AS position, 'line' AS column_name, 'string' AS data_type, CAST(count(*) FILTER (WHERE NOT line IS NULL) AS BIGINT) AS non_null FROM feed_lines
UNION ALL
SELECT 'feed_lines' AS table_name, CAST(5 AS INTEGER) AS position, 'received_at' AS column_name, 'timestamp' AS data_type, CAST(count(*) FILTER (WHERE NOT received_at IS NULL) AS BIGINT) AS non_null FROM feed_lines
