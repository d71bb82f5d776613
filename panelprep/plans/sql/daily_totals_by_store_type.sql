-- Daily totals per store type over the left join with the store table.
SELECT s.date, m.store_type, CAST(coalesce(sum(s.sales), 0) AS BIGINT) AS total_sales,
       CAST(count(*) FILTER (WHERE s.open = 1) AS BIGINT) AS open_rows, count(DISTINCT s.store_id) AS n_stores
FROM store_days s LEFT JOIN store_meta m ON s.store_id = m.store_id
WHERE m.store_type IS NOT NULL AND s.date IS NOT NULL
GROUP BY s.date, m.store_type
