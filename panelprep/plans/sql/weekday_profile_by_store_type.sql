-- Weekday profile per store type, all days and open days.
WITH wd(position, weekday) AS (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')), j AS (
  SELECT m.store_type, s.date, s.sales, s.open FROM store_days s LEFT JOIN store_meta m ON s.store_id = m.store_id
  WHERE m.store_type IS NOT NULL
), g AS (
  SELECT store_type, isodow(date) AS pos, avg(sales) AS mean_all, avg(CASE WHEN open = 1 THEN sales END) AS mean_open
  FROM j GROUP BY 1, 2
), t AS (SELECT DISTINCT store_type FROM j)
SELECT t.store_type, CAST(wd.position AS INTEGER) AS position, wd.weekday, g.mean_all, g.mean_open
FROM t CROSS JOIN wd LEFT JOIN g ON g.store_type = t.store_type AND g.pos = wd.position
