-- Monthly growth on store-days that also traded 364 days earlier.
WITH latest AS (
  SELECT * FROM store_days
  QUALIFY row_number() OVER (PARTITION BY store_id, date
                             ORDER BY loaded_at DESC NULLS LAST, sales DESC NULLS LAST, customers DESC NULLS LAST,
                                      open DESC NULLS LAST, promo DESC NULLS LAST, state_holiday DESC NULLS LAST,
                                      school_holiday DESC NULLS LAST) = 1
), traded AS (
  SELECT store_id, date, sales FROM latest WHERE open = 1 AND sales IS NOT NULL
)
SELECT CAST(date_trunc('month', a.date) AS DATE) AS month, count(DISTINCT a.store_id) AS n_stores, count(*) AS n_days,
       CAST(sum(a.sales) AS BIGINT) AS total_sales, CAST(sum(b.sales) AS BIGINT) AS base_sales,
       CASE WHEN sum(b.sales) <> 0 THEN sum(a.sales) / sum(b.sales) - 1 END AS growth
FROM traded a JOIN traded b ON a.store_id = b.store_id AND b.date = a.date - 364
GROUP BY 1
