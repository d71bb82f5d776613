-- Shape, nulls, duplicates, gaps and key agreement of the three panel tables, one value per check.
SELECT 'store_days' AS table_name, 'n_rows' AS check_name, CAST((SELECT count(*) FROM store_days) AS BIGINT) AS value
UNION ALL
SELECT 'store_days' AS table_name, 'n_cols' AS check_name, CAST(9 AS BIGINT) AS value
UNION ALL
SELECT 'store_days' AS table_name, 'null_cells' AS check_name, CAST((SELECT count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE date IS NULL) + count(*) FILTER (WHERE sales IS NULL) + count(*) FILTER (WHERE customers IS NULL) + count(*) FILTER (WHERE open IS NULL) + count(*) FILTER (WHERE promo IS NULL) + count(*) FILTER (WHERE state_holiday IS NULL) + count(*) FILTER (WHERE school_holiday IS NULL) + count(*) FILTER (WHERE loaded_at IS NULL) FROM store_days) AS BIGINT) AS value
UNION ALL
SELECT 'store_days' AS table_name, 'duplicate_rows' AS check_name, CAST((SELECT count(*) FROM store_days) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_days)) AS BIGINT) AS value
UNION ALL
SELECT 'store_days' AS table_name, 'duplicate_keys' AS check_name, CAST((SELECT count(*) FROM store_days) - (SELECT count(*) FROM (SELECT DISTINCT store_id, date FROM store_days)) AS BIGINT) AS value
UNION ALL
SELECT 'store_days' AS table_name, 'distinct_stores' AS check_name, CAST((SELECT count(DISTINCT store_id) FROM store_days) AS BIGINT) AS value
UNION ALL
SELECT 'store_days' AS table_name, 'stores_with_gaps' AS check_name, CAST((SELECT count(*) FILTER (WHERE m > 0) FROM (SELECT store_id, max(date) - min(date) + 1 - count(DISTINCT date) AS m FROM store_days WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY store_id)) AS BIGINT) AS value
UNION ALL
SELECT 'store_days' AS table_name, 'missing_days' AS check_name, CAST((SELECT coalesce(sum(m), 0) FROM (SELECT store_id, max(date) - min(date) + 1 - count(DISTINCT date) AS m FROM store_days WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY store_id)) AS BIGINT) AS value
UNION ALL
SELECT 'store_days' AS table_name, 'stores_not_in_meta' AS check_name, CAST((SELECT count(*) FROM (SELECT store_id FROM store_days WHERE store_id IS NOT NULL EXCEPT SELECT store_id FROM store_meta)) AS BIGINT) AS value
UNION ALL
SELECT 'horizon_days' AS table_name, 'n_rows' AS check_name, CAST((SELECT count(*) FROM horizon_days) AS BIGINT) AS value
UNION ALL
SELECT 'horizon_days' AS table_name, 'n_cols' AS check_name, CAST(7 AS BIGINT) AS value
UNION ALL
SELECT 'horizon_days' AS table_name, 'null_cells' AS check_name, CAST((SELECT count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE date IS NULL) + count(*) FILTER (WHERE customers IS NULL) + count(*) FILTER (WHERE open IS NULL) + count(*) FILTER (WHERE promo IS NULL) + count(*) FILTER (WHERE state_holiday IS NULL) + count(*) FILTER (WHERE school_holiday IS NULL) FROM horizon_days) AS BIGINT) AS value
UNION ALL
SELECT 'horizon_days' AS table_name, 'duplicate_rows' AS check_name, CAST((SELECT count(*) FROM horizon_days) - (SELECT count(*) FROM (SELECT DISTINCT * FROM horizon_days)) AS BIGINT) AS value
UNION ALL
SELECT 'horizon_days' AS table_name, 'duplicate_keys' AS check_name, CAST((SELECT count(*) FROM horizon_days) - (SELECT count(*) FROM (SELECT DISTINCT store_id, date FROM horizon_days)) AS BIGINT) AS value
UNION ALL
SELECT 'horizon_days' AS table_name, 'distinct_stores' AS check_name, CAST((SELECT count(DISTINCT store_id) FROM horizon_days) AS BIGINT) AS value
UNION ALL
SELECT 'horizon_days' AS table_name, 'stores_with_gaps' AS check_name, CAST((SELECT count(*) FILTER (WHERE m > 0) FROM (SELECT store_id, max(date) - min(date) + 1 - count(DISTINCT date) AS m FROM horizon_days WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY store_id)) AS BIGINT) AS value
UNION ALL
SELECT 'horizon_days' AS table_name, 'missing_days' AS check_name, CAST((SELECT coalesce(sum(m), 0) FROM (SELECT store_id, max(date) - min(date) + 1 - count(DISTINCT date) AS m FROM horizon_days WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY store_id)) AS BIGINT) AS value
UNION ALL
SELECT 'horizon_days' AS table_name, 'stores_not_in_meta' AS check_name, CAST((SELECT count(*) FROM (SELECT store_id FROM horizon_days WHERE store_id IS NOT NULL EXCEPT SELECT store_id FROM store_meta)) AS BIGINT) AS value
UNION ALL
SELECT 'store_meta' AS table_name, 'n_rows' AS check_name, CAST((SELECT count(*) FROM store_meta) AS BIGINT) AS value
UNION ALL
SELECT 'store_meta' AS table_name, 'n_cols' AS check_name, CAST(4 AS BIGINT) AS value
UNION ALL
SELECT 'store_meta' AS table_name, 'null_cells' AS check_name, CAST((SELECT count(*) FILTER (WHERE store_id IS NULL) + count(*) FILTER (WHERE store_type IS NULL) + count(*) FILTER (WHERE assortment IS NULL) + count(*) FILTER (WHERE competition_distance IS NULL OR isnan(competition_distance)) FROM store_meta) AS BIGINT) AS value
UNION ALL
SELECT 'store_meta' AS table_name, 'duplicate_rows' AS check_name, CAST((SELECT count(*) FROM store_meta) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_meta)) AS BIGINT) AS value
UNION ALL
SELECT 'store_meta' AS table_name, 'duplicate_keys' AS check_name, CAST((SELECT count(*) FROM store_meta) - (SELECT count(*) FROM (SELECT DISTINCT store_id FROM store_meta)) AS BIGINT) AS value
UNION ALL
SELECT 'store_meta' AS table_name, 'distinct_stores' AS check_name, CAST((SELECT count(DISTINCT store_id) FROM store_meta) AS BIGINT) AS value
UNION ALL
SELECT 'store_meta' AS table_name, 'stores_without_history' AS check_name, CAST((SELECT count(*) FROM (SELECT store_id FROM store_meta WHERE store_id IS NOT NULL EXCEPT SELECT store_id FROM store_days)) AS BIGINT) AS value
