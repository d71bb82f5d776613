-- Per horizon store: rows, span, unknown open days, history days and attribute presence.
WITH h AS (
  SELECT store_id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
         CAST(count(*) FILTER (WHERE open IS NULL) AS BIGINT) AS null_open
  FROM horizon_days WHERE store_id IS NOT NULL GROUP BY store_id
), hist AS (
  SELECT store_id, count(DISTINCT date) AS history_days FROM store_days GROUP BY store_id
), meta AS (
  SELECT store_id, count(*) AS meta_rows,
         bool_or(competition_distance IS NOT NULL AND NOT isnan(competition_distance)) AS known
  FROM store_meta GROUP BY store_id
)
SELECT h.store_id, h.n_rows, h.first_date, h.last_date, h.null_open,
       CAST(coalesce(hist.history_days, 0) AS BIGINT) AS history_days,
       CAST(coalesce(meta.meta_rows, 0) AS BIGINT) AS meta_rows,
       coalesce(meta.known, false) AS distance_known
FROM h LEFT JOIN hist ON h.store_id = hist.store_id LEFT JOIN meta ON h.store_id = meta.store_id
