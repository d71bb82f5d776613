-- Latest history per store and ISO week.
WITH latest AS (
  SELECT * FROM store_days
  QUALIFY row_number() OVER (PARTITION BY store_id, date
                             ORDER BY loaded_at DESC NULLS LAST, sales DESC NULLS LAST, customers DESC NULLS LAST,
                                      open DESC NULLS LAST, promo DESC NULLS LAST, state_holiday DESC NULLS LAST,
                                      school_holiday DESC NULLS LAST) = 1
)
SELECT store_id, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS n_days,
       CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales,
       count(*) FILTER (WHERE open = 1) AS open_days, count(*) FILTER (WHERE promo = 1) AS promo_days
FROM latest GROUP BY ALL
