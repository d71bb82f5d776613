-- Count, mean, sample std, min, interpolated quartiles and max of numeric history columns.
SELECT 'sales' AS column_name, count(CAST(CASE WHEN isnan(CAST(sales AS DOUBLE)) THEN NULL ELSE sales END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(CAST(sales AS DOUBLE)) THEN NULL ELSE sales END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(CAST(sales AS DOUBLE)) THEN NULL ELSE sales END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(CAST(sales AS DOUBLE)) THEN NULL ELSE sales END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(CAST(sales AS DOUBLE)) THEN NULL ELSE sales END AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(CASE WHEN isnan(CAST(sales AS DOUBLE)) THEN NULL ELSE sales END AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(CASE WHEN isnan(CAST(sales AS DOUBLE)) THEN NULL ELSE sales END AS DOUBLE), 0.75) AS q75, max(CAST(CASE WHEN isnan(CAST(sales AS DOUBLE)) THEN NULL ELSE sales END AS DOUBLE)) AS max FROM store_days
UNION ALL
SELECT 'customers' AS column_name, count(CAST(CASE WHEN isnan(CAST(customers AS DOUBLE)) THEN NULL ELSE customers END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(CAST(customers AS DOUBLE)) THEN NULL ELSE customers END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(CAST(customers AS DOUBLE)) THEN NULL ELSE customers END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(CAST(customers AS DOUBLE)) THEN NULL ELSE customers END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(CAST(customers AS DOUBLE)) THEN NULL ELSE customers END AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(CASE WHEN isnan(CAST(customers AS DOUBLE)) THEN NULL ELSE customers END AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(CASE WHEN isnan(CAST(customers AS DOUBLE)) THEN NULL ELSE customers END AS DOUBLE), 0.75) AS q75, max(CAST(CASE WHEN isnan(CAST(customers AS DOUBLE)) THEN NULL ELSE customers END AS DOUBLE)) AS max FROM store_days
UNION ALL
SELECT 'open' AS column_name, count(CAST(CASE WHEN isnan(CAST(open AS DOUBLE)) THEN NULL ELSE open END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(CAST(open AS DOUBLE)) THEN NULL ELSE open END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(CAST(open AS DOUBLE)) THEN NULL ELSE open END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(CAST(open AS DOUBLE)) THEN NULL ELSE open END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(CAST(open AS DOUBLE)) THEN NULL ELSE open END AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(CASE WHEN isnan(CAST(open AS DOUBLE)) THEN NULL ELSE open END AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(CASE WHEN isnan(CAST(open AS DOUBLE)) THEN NULL ELSE open END AS DOUBLE), 0.75) AS q75, max(CAST(CASE WHEN isnan(CAST(open AS DOUBLE)) THEN NULL ELSE open END AS DOUBLE)) AS max FROM store_days
UNION ALL
SELECT 'promo' AS column_name, count(CAST(CASE WHEN isnan(CAST(promo AS DOUBLE)) THEN NULL ELSE promo END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(CAST(promo AS DOUBLE)) THEN NULL ELSE promo END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(CAST(promo AS DOUBLE)) THEN NULL ELSE promo END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(CAST(promo AS DOUBLE)) THEN NULL ELSE promo END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(CAST(promo AS DOUBLE)) THEN NULL ELSE promo END AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(CASE WHEN isnan(CAST(promo AS DOUBLE)) THEN NULL ELSE promo END AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(CASE WHEN isnan(CAST(promo AS DOUBLE)) THEN NULL ELSE promo END AS DOUBLE), 0.75) AS q75, max(CAST(CASE WHEN isnan(CAST(promo AS DOUBLE)) THEN NULL ELSE promo END AS DOUBLE)) AS max FROM store_days
UNION ALL
SELECT 'school_holiday' AS column_name, count(CAST(CASE WHEN isnan(CAST(school_holiday AS DOUBLE)) THEN NULL ELSE school_holiday END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(CAST(school_holiday AS DOUBLE)) THEN NULL ELSE school_holiday END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(CAST(school_holiday AS DOUBLE)) THEN NULL ELSE school_holiday END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(CAST(school_holiday AS DOUBLE)) THEN NULL ELSE school_holiday END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(CAST(school_holiday AS DOUBLE)) THEN NULL ELSE school_holiday END AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(CASE WHEN isnan(CAST(school_holiday AS DOUBLE)) THEN NULL ELSE school_holiday END AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(CASE WHEN isnan(CAST(school_holiday AS DOUBLE)) THEN NULL ELSE school_holiday END AS DOUBLE), 0.75) AS q75, max(CAST(CASE WHEN isnan(CAST(school_holiday AS DOUBLE)) THEN NULL ELSE school_holiday END AS DOUBLE)) AS max FROM store_days
