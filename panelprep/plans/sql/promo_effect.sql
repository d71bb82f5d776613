-- Count, mean, exact median and sample std of sales per promotion flag.
SELECT promo, CASE promo WHEN 0 THEN 'No Promotion' WHEN 1 THEN 'Promotion' END AS label, count(sales) AS n_sales, avg(sales) AS mean_sales, median(CAST(sales AS DOUBLE)) AS median_sales, stddev_samp(sales) AS std_sales FROM store_days WHERE promo IS NOT NULL GROUP BY promo
