-- The latest version of each store and day, with the number of versions.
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
)
SELECT store_id, date, sales, customers, open, promo, state_holiday, school_holiday, loaded_at, n_versions FROM latest
