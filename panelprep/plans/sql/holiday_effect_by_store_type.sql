-- Rows and mean sales per store type and holiday type, all days and open days.
SELECT m.store_type, s.state_holiday, count(*) AS n_rows, CAST(count(*) FILTER (WHERE s.open = 1) AS BIGINT) AS open_rows,
       avg(s.sales) AS mean_all, avg(CASE WHEN s.open = 1 THEN s.sales END) AS mean_open
FROM store_days s LEFT JOIN store_meta m ON s.store_id = m.store_id
WHERE m.store_type IS NOT NULL AND s.state_holiday IS NOT NULL
GROUP BY m.store_type, s.state_holiday
