-- Promotion effect on open days per store type, store attributes left-joined.
WITH j AS (SELECT s.*, m.store_type FROM store_days s LEFT JOIN store_meta m ON s.store_id = m.store_id)
SELECT store_type, promo, count(sales) AS n_sales, avg(sales) AS mean_sales, median(CAST(sales AS DOUBLE)) AS median_sales, stddev_samp(sales) AS std_sales FROM j WHERE open = 1 AND store_type IS NOT NULL AND promo IS NOT NULL GROUP BY store_type, promo
