-- Horizon rows with a date per store.
SELECT store_id, count(date) AS n_rows FROM horizon_days WHERE store_id IS NOT NULL GROUP BY store_id
