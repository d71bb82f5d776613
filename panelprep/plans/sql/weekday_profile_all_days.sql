-- Mean sales per weekday, Monday first, closed days included.
WITH wd(position, weekday) AS (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')), g AS (
  SELECT isodow(date) AS pos, count(sales) AS n, avg(sales) AS m FROM store_days  GROUP BY 1
)
SELECT CAST(wd.position AS INTEGER) AS position, wd.weekday, coalesce(g.n, 0) AS n_values, g.m AS mean_sales
FROM wd LEFT JOIN g ON wd.position = g.pos
