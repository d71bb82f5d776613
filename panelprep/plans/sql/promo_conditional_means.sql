-- Mean sales per promotion flag, all days and open days.
SELECT promo, avg(sales) AS mean_all, avg(CASE WHEN open = 1 THEN sales END) AS mean_open
FROM store_days WHERE promo IS NOT NULL GROUP BY promo
