-- Missing values per column of every source table (NaN counts as missing).
SELECT 'store_days' AS table_name, 'store_id' AS column_name, CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS null_count FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_count FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, 'sales' AS column_name, CAST(count(*) FILTER (WHERE sales IS NULL) AS BIGINT) AS null_count FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, 'customers' AS column_name, CAST(count(*) FILTER (WHERE customers IS NULL) AS BIGINT) AS null_count FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, 'open' AS column_name, CAST(count(*) FILTER (WHERE open IS NULL) AS BIGINT) AS null_count FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, 'promo' AS column_name, CAST(count(*) FILTER (WHERE promo IS NULL) AS BIGINT) AS null_count FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, 'state_holiday' AS column_name, CAST(count(*) FILTER (WHERE state_holiday IS NULL) AS BIGINT) AS null_count FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, 'school_holiday' AS column_name, CAST(count(*) FILTER (WHERE school_holiday IS NULL) AS BIGINT) AS null_count FROM store_days
UNION ALL
SELECT 'store_days' AS table_name, 'loaded_at' AS column_name, CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS null_count FROM store_days
UNION ALL
SELECT 'horizon_days' AS table_name, 'store_id' AS column_name, CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS null_count FROM horizon_days
UNION ALL
SELECT 'horizon_days' AS table_name, 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_count FROM horizon_days
UNION ALL
SELECT 'horizon_days' AS table_name, 'customers' AS column_name, CAST(count(*) FILTER (WHERE customers IS NULL) AS BIGINT) AS null_count FROM horizon_days
UNION ALL
SELECT 'horizon_days' AS table_name, 'open' AS column_name, CAST(count(*) FILTER (WHERE open IS NULL) AS BIGINT) AS null_count FROM horizon_days
UNION ALL
SELECT 'horizon_days' AS table_name, 'promo' AS column_name, CAST(count(*) FILTER (WHERE promo IS NULL) AS BIGINT) AS null_count FROM horizon_days
UNION ALL
SELECT 'horizon_days' AS table_name, 'state_holiday' AS column_name, CAST(count(*) FILTER (WHERE state_holiday IS NULL) AS BIGINT) AS null_count FROM horizon_days
UNION ALL
SELECT 'horizon_days' AS table_name, 'school_holiday' AS column_name, CAST(count(*) FILTER (WHERE school_holiday IS NULL) AS BIGINT) AS null_count FROM horizon_days
UNION ALL
SELECT 'store_meta' AS table_name, 'store_id' AS column_name, CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS null_count FROM store_meta
UNION ALL
SELECT 'store_meta' AS table_name, 'store_type' AS column_name, CAST(count(*) FILTER (WHERE store_type IS NULL) AS BIGINT) AS null_count FROM store_meta
UNION ALL
SELECT 'store_meta' AS table_name, 'assortment' AS column_name, CAST(count(*) FILTER (WHERE assortment IS NULL) AS BIGINT) AS null_count FROM store_meta
UNION ALL
SELECT 'store_meta' AS table_name, 'competition_distance' AS column_name, CAST(count(*) FILTER (WHERE (competition_distance IS NULL OR isnan(competition_distance))) AS BIGINT) AS null_count FROM store_meta
UNION ALL
SELECT 'feed_lines' AS table_name, 'line_id' AS column_name, CAST(count(*) FILTER (WHERE line_id IS NULL) AS BIGINT) AS null_count FROM feed_lines
UNION ALL
SELECT 'feed_lines' AS table_name, 'file_name' AS column_name, CAST(count(*) FILTER (WHERE file_name IS NULL) AS BIGINT) AS null_count FROM feed_lines
UNION ALL
SELECT 'feed_lines' AS table_name, 'line_no' AS column_name, CAST(count(*) FILTER (WHERE line_no IS NULL) AS BIGINT) AS null_count FROM feed_lines
UNION ALL
SELECT 'feed_lines' AS table_name, 'line' AS column_name, CAST(count(*) FILTER (WHERE line IS NULL) AS BIGINT) AS null_count FROM feed_lines
UNION ALL
SELECT 'feed_lines' AS table_name, 'received_at' AS column_name, CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS null_count FROM feed_lines
