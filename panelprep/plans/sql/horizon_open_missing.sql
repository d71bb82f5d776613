-- Horizon rows whose open flag is unknown.
SELECT store_id, date, customers, open, promo, state_holiday, school_holiday FROM horizon_days WHERE open IS NULL
