-- The latest 30 days of store_1's latest history, oldest first.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *,
           row_number() OVER (PARTITION BY store_id, date
                              ORDER BY loaded_at DESC NULLS LAST, sales DESC NULLS LAST, customers DESC NULLS LAST,
                                       open DESC NULLS LAST, promo DESC NULLS LAST, state_holiday DESC NULLS LAST,
                                       school_holiday DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY store_id, date) AS n_versions
    FROM store_days
  ) WHERE rn = 1
), top AS (
  SELECT date, open, sales, promo FROM latest WHERE store_id = 'store_1' ORDER BY date DESC LIMIT 30
)
SELECT CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS position, date, open, sales, promo FROM top
