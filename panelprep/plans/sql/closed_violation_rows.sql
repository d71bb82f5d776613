-- Closed rows that report sales or customers, flagged per measure.
SELECT store_id, date, sales, customers, open, promo, state_holiday, school_holiday, loaded_at,
       (sales IS NULL OR sales <> 0) AS sales_bad, (customers IS NULL OR customers <> 0) AS customers_bad
FROM store_days
WHERE open = 0 AND (sales IS NULL OR sales <> 0 OR customers IS NULL OR customers <> 0)
