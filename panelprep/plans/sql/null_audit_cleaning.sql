-- Nulls per column of horizon and store tables before and after cleaning.
WITH fh AS (
  SELECT store_id, date, customers, CASE WHEN open IS NULL AND store_id IN ('store_1') THEN 1 ELSE open END AS open,
         promo, state_holiday, school_holiday
  FROM horizon_days
), filled AS (
  SELECT store_id, store_type, assortment,
         coalesce(CASE WHEN isnan(competition_distance) THEN NULL ELSE competition_distance END,
                  (SELECT median(competition_distance) FROM store_meta WHERE NOT isnan(competition_distance))) AS competition_distance
  FROM store_meta
), a AS (
  SELECT 'horizon_days' AS table_name, 'store_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE store_id IS NULL) FROM horizon_days) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FILTER (WHERE store_id IS NULL) FROM fh) AS BIGINT) AS nulls_after
  UNION ALL
  SELECT 'horizon_days' AS table_name, 'date' AS column_name, CAST((SELECT count(*) FILTER (WHERE date IS NULL) FROM horizon_days) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FILTER (WHERE date IS NULL) FROM fh) AS BIGINT) AS nulls_after
  UNION ALL
  SELECT 'horizon_days' AS table_name, 'customers' AS column_name, CAST((SELECT count(*) FILTER (WHERE customers IS NULL) FROM horizon_days) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FILTER (WHERE customers IS NULL) FROM fh) AS BIGINT) AS nulls_after
  UNION ALL
  SELECT 'horizon_days' AS table_name, 'open' AS column_name, CAST((SELECT count(*) FILTER (WHERE open IS NULL) FROM horizon_days) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FILTER (WHERE open IS NULL) FROM fh) AS BIGINT) AS nulls_after
  UNION ALL
  SELECT 'horizon_days' AS table_name, 'promo' AS column_name, CAST((SELECT count(*) FILTER (WHERE promo IS NULL) FROM horizon_days) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FILTER (WHERE promo IS NULL) FROM fh) AS BIGINT) AS nulls_after
  UNION ALL
  SELECT 'horizon_days' AS table_name, 'state_holiday' AS column_name, CAST((SELECT count(*) FILTER (WHERE state_holiday IS NULL) FROM horizon_days) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FILTER (WHERE state_holiday IS NULL) FROM fh) AS BIGINT) AS nulls_after
  UNION ALL
  SELECT 'horizon_days' AS table_name, 'school_holiday' AS column_name, CAST((SELECT count(*) FILTER (WHERE school_holiday IS NULL) FROM horizon_days) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FILTER (WHERE school_holiday IS NULL) FROM fh) AS BIGINT) AS nulls_after
  UNION ALL
  SELECT 'store_meta' AS table_name, 'store_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE store_id IS NULL) FROM store_meta) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FILTER (WHERE store_id IS NULL) FROM filled) AS BIGINT) AS nulls_after
  UNION ALL
  SELECT 'store_meta' AS table_name, 'store_type' AS column_name, CAST((SELECT count(*) FILTER (WHERE store_type IS NULL) FROM store_meta) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FILTER (WHERE store_type IS NULL) FROM filled) AS BIGINT) AS nulls_after
  UNION ALL
  SELECT 'store_meta' AS table_name, 'assortment' AS column_name, CAST((SELECT count(*) FILTER (WHERE assortment IS NULL) FROM store_meta) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FILTER (WHERE assortment IS NULL) FROM filled) AS BIGINT) AS nulls_after
  UNION ALL
  SELECT 'store_meta' AS table_name, 'competition_distance' AS column_name, CAST((SELECT count(*) FILTER (WHERE (competition_distance IS NULL OR isnan(competition_distance))) FROM store_meta) AS BIGINT) AS nulls_before, CAST((SELECT count(*) FILTER (WHERE (competition_distance IS NULL OR isnan(competition_distance))) FROM filled) AS BIGINT) AS nulls_after
)
SELECT table_name, column_name, nulls_before, nulls_after, nulls_before - nulls_after AS filled FROM a
