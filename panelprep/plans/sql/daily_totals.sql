-- Sales (nulls as 0) and rows per date.
SELECT date, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales, count(*) AS n_rows
FROM store_days WHERE date IS NOT NULL GROUP BY date
