-- Runs of at least 14 calendar days without trading, found on the full calendar of each store.
WITH latest AS (
  SELECT * FROM store_days
  QUALIFY row_number() OVER (PARTITION BY store_id, date
                             ORDER BY loaded_at DESC NULLS LAST, sales DESC NULLS LAST, customers DESC NULLS LAST,
                                      open DESC NULLS LAST, promo DESC NULLS LAST, state_holiday DESC NULLS LAST,
                                      school_holiday DESC NULLS LAST) = 1
), days AS (
  SELECT store_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM latest GROUP BY store_id
), idle AS (
  SELECT d.store_id, d.date, l.date IS NULL AS missing,
         d.date - CAST(row_number() OVER (PARTITION BY d.store_id ORDER BY d.date) AS INTEGER) AS run
  FROM days d LEFT JOIN latest l ON d.store_id = l.store_id AND d.date = l.date
  WHERE l.open IS DISTINCT FROM 1
)
SELECT store_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       CAST(count(*) FILTER (WHERE missing) AS INTEGER) AS missing_days
FROM idle GROUP BY store_id, run HAVING count(*) >= 14
