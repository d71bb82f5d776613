-- Seven-row trailing mean of each store's latest daily sales.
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
SELECT store_id, date, sales,
       CASE WHEN count(sales) OVER w = 7 THEN avg(sales) OVER w END AS rolling_mean
FROM latest WINDOW w AS (PARTITION BY store_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
