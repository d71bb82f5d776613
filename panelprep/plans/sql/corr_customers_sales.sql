-- Correlation of customers and sales over all history rows.
SELECT CAST(count(*) FILTER (WHERE customers IS NOT NULL AND sales IS NOT NULL) AS BIGINT) AS n_pairs,
       regr_sxy(CAST(sales AS DOUBLE), CAST(customers AS DOUBLE)) / nullif(sqrt(regr_sxx(CAST(sales AS DOUBLE), CAST(customers AS DOUBLE)) * regr_syy(CAST(sales AS DOUBLE), CAST(customers AS DOUBLE))), 0) AS corr
FROM store_days
