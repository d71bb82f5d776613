-- Count, mean, exact median and sample std of sales per holiday type.
SELECT state_holiday, count(sales) AS n_sales, avg(sales) AS mean_sales, median(CAST(sales AS DOUBLE)) AS median_sales, stddev_samp(sales) AS std_sales FROM store_days WHERE state_holiday IS NOT NULL GROUP BY state_holiday
