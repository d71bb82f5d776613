-- Seven-row trailing mean of daily totals, null for the first six rows.
WITH d AS (
  SELECT date, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales FROM store_days WHERE date IS NOT NULL GROUP BY date
)
SELECT date, total_sales,
       CASE WHEN count(total_sales) OVER w = 7 THEN avg(total_sales) OVER w END AS rolling_mean
FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
