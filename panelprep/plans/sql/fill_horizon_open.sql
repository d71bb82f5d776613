-- Unknown open flags of store_1 set to 1; everything else unchanged.
SELECT store_id, date, customers,
       CASE WHEN open IS NULL AND store_id IN ('store_1') THEN 1 ELSE open END AS open,
       promo, state_holiday, school_holiday
FROM horizon_days
