-- The first five history rows in store, date and load order.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY store_id NULLS LAST, date NULLS LAST, loaded_at NULLS LAST, sales NULLS LAST,
                                 customers NULLS LAST, open NULLS LAST, promo NULLS LAST, state_holiday NULLS LAST,
                                 school_holiday NULLS LAST) AS INTEGER) AS position,
         store_id, date, sales, customers, open, promo, state_holiday, school_holiday, loaded_at
  FROM store_days
) WHERE position <= 5
