-- Rows and mean sales per holiday type, all days and open days.
SELECT state_holiday, count(*) AS n_rows, CAST(count(*) FILTER (WHERE open = 1) AS BIGINT) AS open_rows,
       avg(sales) AS mean_all, avg(CASE WHEN open = 1 THEN sales END) AS mean_open
FROM store_days WHERE state_holiday IS NOT NULL GROUP BY state_holiday
