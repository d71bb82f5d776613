-- Rows, columns and nulls per column before and after both store joins.
WITH fh AS (
  SELECT store_id, date, customers, CASE WHEN open IS NULL AND store_id IN ('store_1') THEN 1 ELSE open END AS open,
         promo, state_holiday, school_holiday
  FROM horizon_days
), filled AS (
  SELECT store_id, store_type, assortment,
         coalesce(CASE WHEN isnan(competition_distance) THEN NULL ELSE competition_distance END,
                  (SELECT median(competition_distance) FROM store_meta WHERE NOT isnan(competition_distance))) AS competition_distance
  FROM store_meta
), sm AS (
  SELECT s.*, f.store_type, f.assortment, f.competition_distance FROM store_days s LEFT JOIN filled f ON s.store_id = f.store_id
), fm AS (
  SELECT h.*, f.store_type, f.assortment, f.competition_distance FROM fh h LEFT JOIN filled f ON h.store_id = f.store_id
)
SELECT 'sales_meta' AS table_name, CAST(1 AS INTEGER) AS position, 'store_id' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE store_id IS NULL) FROM sm) AS BIGINT) AS null_count, (SELECT count(*) FROM store_days) AS rows_before, (SELECT count(*) FROM sm) AS rows_after, CAST(9 AS INTEGER) AS cols_before, CAST(12 AS INTEGER) AS cols_after
UNION ALL
SELECT 'sales_meta' AS table_name, CAST(2 AS INTEGER) AS position, 'date' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE date IS NULL) FROM sm) AS BIGINT) AS null_count, (SELECT count(*) FROM store_days) AS rows_before, (SELECT count(*) FROM sm) AS rows_after, CAST(9 AS INTEGER) AS cols_before, CAST(12 AS INTEGER) AS cols_after
UNION ALL
SELECT 'sales_meta' AS table_name, CAST(3 AS INTEGER) AS position, 'sales' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE sales IS NULL) FROM sm) AS BIGINT) AS null_count, (SELECT count(*) FROM store_days) AS rows_before, (SELECT count(*) FROM sm) AS rows_after, CAST(9 AS INTEGER) AS cols_before, CAST(12 AS INTEGER) AS cols_after
UNION ALL
SELECT 'sales_meta' AS table_name, CAST(4 AS INTEGER) AS position, 'customers' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE customers IS NULL) FROM sm) AS BIGINT) AS null_count, (SELECT count(*) FROM store_days) AS rows_before, (SELECT count(*) FROM sm) AS rows_after, CAST(9 AS INTEGER) AS cols_before, CAST(12 AS INTEGER) AS cols_after
UNION ALL
SELECT 'sales_meta' AS table_name, CAST(5 AS INTEGER) AS position, 'open' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE open IS NULL) FROM sm) AS BIGINT) AS null_count, (SELECT count(*) FROM store_days) AS rows_before, (SELECT count(*) FROM sm) AS rows_after, CAST(9 AS INTEGER) AS cols_before, CAST(12 AS INTEGER) AS cols_after
UNION ALL
SELECT 'sales_meta' AS table_name, CAST(6 AS INTEGER) AS position, 'promo' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE promo IS NULL) FROM sm) AS BIGINT) AS null_count, (SELECT count(*) FROM store_days) AS rows_before, (SELECT count(*) FROM sm) AS rows_after, CAST(9 AS INTEGER) AS cols_before, CAST(12 AS INTEGER) AS cols_after
UNION ALL
SELECT 'sales_meta' AS table_name, CAST(7 AS INTEGER) AS position, 'state_holiday' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE state_holiday IS NULL) FROM sm) AS BIGINT) AS null_count, (SELECT count(*) FROM store_days) AS rows_before, (SELECT count(*) FROM sm) AS rows_after, CAST(9 AS INTEGER) AS cols_before, CAST(12 AS INTEGER) AS cols_after
UNION ALL
SELECT 'sales_meta' AS table_name, CAST(8 AS INTEGER) AS position, 'school_holiday' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE school_holiday IS NULL) FROM sm) AS BIGINT) AS null_count, (SELECT count(*) FROM store_days) AS rows_before, (SELECT count(*) FROM sm) AS rows_after, CAST(9 AS INTEGER) AS cols_before, CAST(12 AS INTEGER) AS cols_after
UNION ALL
SELECT 'sales_meta' AS table_name, CAST(9 AS INTEGER) AS position, 'loaded_at' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE loaded_at IS NULL) FROM sm) AS BIGINT) AS null_count, (SELECT count(*) FROM store_days) AS rows_before, (SELECT count(*) FROM sm) AS rows_after, CAST(9 AS INTEGER) AS cols_before, CAST(12 AS INTEGER) AS cols_after
UNION ALL
SELECT 'sales_meta' AS table_name, CAST(10 AS INTEGER) AS position, 'store_type' AS column_name, true AS is_new, CAST((SELECT count(*) FILTER (WHERE store_type IS NULL) FROM sm) AS BIGINT) AS null_count, (SELECT count(*) FROM store_days) AS rows_before, (SELECT count(*) FROM sm) AS rows_after, CAST(9 AS INTEGER) AS cols_before, CAST(12 AS INTEGER) AS cols_after
UNION ALL
SELECT 'sales_meta' AS table_name, CAST(11 AS INTEGER) AS position, 'assortment' AS column_name, true AS is_new, CAST((SELECT count(*) FILTER (WHERE assortment IS NULL) FROM sm) AS BIGINT) AS null_count, (SELECT count(*) FROM store_days) AS rows_before, (SELECT count(*) FROM sm) AS rows_after, CAST(9 AS INTEGER) AS cols_before, CAST(12 AS INTEGER) AS cols_after
UNION ALL
SELECT 'sales_meta' AS table_name, CAST(12 AS INTEGER) AS position, 'competition_distance' AS column_name, true AS is_new, CAST((SELECT count(*) FILTER (WHERE competition_distance IS NULL) FROM sm) AS BIGINT) AS null_count, (SELECT count(*) FROM store_days) AS rows_before, (SELECT count(*) FROM sm) AS rows_after, CAST(9 AS INTEGER) AS cols_before, CAST(12 AS INTEGER) AS cols_after
UNION ALL
SELECT 'future_meta' AS table_name, CAST(1 AS INTEGER) AS position, 'store_id' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE store_id IS NULL) FROM fm) AS BIGINT) AS null_count, (SELECT count(*) FROM fh) AS rows_before, (SELECT count(*) FROM fm) AS rows_after, CAST(7 AS INTEGER) AS cols_before, CAST(10 AS INTEGER) AS cols_after
UNION ALL
SELECT 'future_meta' AS table_name, CAST(2 AS INTEGER) AS position, 'date' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE date IS NULL) FROM fm) AS BIGINT) AS null_count, (SELECT count(*) FROM fh) AS rows_before, (SELECT count(*) FROM fm) AS rows_after, CAST(7 AS INTEGER) AS cols_before, CAST(10 AS INTEGER) AS cols_after
UNION ALL
SELECT 'future_meta' AS table_name, CAST(3 AS INTEGER) AS position, 'customers' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE customers IS NULL) FROM fm) AS BIGINT) AS null_count, (SELECT count(*) FROM fh) AS rows_before, (SELECT count(*) FROM fm) AS rows_after, CAST(7 AS INTEGER) AS cols_before, CAST(10 AS INTEGER) AS cols_after
UNION ALL
SELECT 'future_meta' AS table_name, CAST(4 AS INTEGER) AS position, 'open' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE open IS NULL) FROM fm) AS BIGINT) AS null_count, (SELECT count(*) FROM fh) AS rows_before, (SELECT count(*) FROM fm) AS rows_after, CAST(7 AS INTEGER) AS cols_before, CAST(10 AS INTEGER) AS cols_after
UNION ALL
SELECT 'future_meta' AS table_name, CAST(5 AS INTEGER) AS position, 'promo' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE promo IS NULL) FROM fm) AS BIGINT) AS null_count, (SELECT count(*) FROM fh) AS rows_before, (SELECT count(*) FROM fm) AS rows_after, CAST(7 AS INTEGER) AS cols_before, CAST(10 AS INTEGER) AS cols_after
UNION ALL
SELECT 'future_meta' AS table_name, CAST(6 AS INTEGER) AS position, 'state_holiday' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE state_holiday IS NULL) FROM fm) AS BIGINT) AS null_count, (SELECT count(*) FROM fh) AS rows_before, (SELECT count(*) FROM fm) AS rows_after, CAST(7 AS INTEGER) AS cols_before, CAST(10 AS INTEGER) AS cols_after
UNION ALL
SELECT 'future_meta' AS table_name, CAST(7 AS INTEGER) AS position, 'school_holiday' AS column_name, false AS is_new, CAST((SELECT count(*) FILTER (WHERE school_holiday IS NULL) FROM fm) AS BIGINT) AS null_count, (SELECT count(*) FROM fh) AS rows_before, (SELECT count(*) FROM fm) AS rows_after, CAST(7 AS INTEGER) AS cols_before, CAST(10 AS INTEGER) AS cols_after
UNION ALL
SELECT 'future_meta' AS table_name, CAST(8 AS INTEGER) AS position, 'store_type' AS column_name, true AS is_new, CAST((SELECT count(*) FILTER (WHERE store_type IS NULL) FROM fm) AS BIGINT) AS null_count, (SELECT count(*) FROM fh) AS rows_before, (SELECT count(*) FROM fm) AS rows_after, CAST(7 AS INTEGER) AS cols_before, CAST(10 AS INTEGER) AS cols_after
UNION ALL
SELECT 'future_meta' AS table_name, CAST(9 AS INTEGER) AS position, 'assortment' AS column_name, true AS is_new, CAST((SELECT count(*) FILTER (WHERE assortment IS NULL) FROM fm) AS BIGINT) AS null_count, (SELECT count(*) FROM fh) AS rows_before, (SELECT count(*) FROM fm) AS rows_after, CAST(7 AS INTEGER) AS cols_before, CAST(10 AS INTEGER) AS cols_after
UNION ALL
SELECT 'future_meta' AS table_name, CAST(10 AS INTEGER) AS position, 'competition_distance' AS column_name, true AS is_new, CAST((SELECT count(*) FILTER (WHERE competition_distance IS NULL) FROM fm) AS BIGINT) AS null_count, (SELECT count(*) FROM fh) AS rows_before, (SELECT count(*) FROM fm) AS rows_after, CAST(7 AS INTEGER) AS cols_before, CAST(10 AS INTEGER) AS cols_after
