-- History rows with sales strictly outside the exact box-plot fences.
WITH q AS (
  SELECT quantile_cont(CAST(sales AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(sales AS DOUBLE), 0.75) AS q3 FROM store_days
), f AS (
  SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT store_id, date, sales, CASE WHEN sales < lo THEN 'low' ELSE 'high' END AS side
FROM store_days, f WHERE sales < lo OR sales > hi
