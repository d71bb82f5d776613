-- Per store, open-day mean sales with and without promotion on the latest history, and the lift.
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
), g AS (
  SELECT store_id, CAST(count(*) FILTER (WHERE promo = 1) AS BIGINT) AS promo_days, CAST(count(*) FILTER (WHERE promo = 0) AS BIGINT) AS plain_days,
         avg(CASE WHEN promo = 1 THEN sales END) AS mean_promo, avg(CASE WHEN promo = 0 THEN sales END) AS mean_plain
  FROM latest WHERE open = 1 AND sales IS NOT NULL AND promo IS NOT NULL GROUP BY store_id
)
SELECT *, CASE WHEN mean_plain = 0 THEN NULL ELSE mean_promo / mean_plain - 1 END AS lift FROM g
