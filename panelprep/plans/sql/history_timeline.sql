-- Versions of each store and day with the span in which each was current.
WITH loads AS (
  SELECT * FROM store_days
  QUALIFY row_number() OVER (PARTITION BY store_id, date, loaded_at
                             ORDER BY sales DESC NULLS LAST, customers DESC NULLS LAST, open DESC NULLS LAST,
                                      promo DESC NULLS LAST, state_holiday DESC NULLS LAST, school_holiday DESC NULLS LAST) = 1
), compared AS (
  SELECT *, row_number() OVER w = 1
            OR sales IS DISTINCT FROM lag(sales) OVER w OR customers IS DISTINCT FROM lag(customers) OVER w
            OR open IS DISTINCT FROM lag(open) OVER w OR promo IS DISTINCT FROM lag(promo) OVER w
            OR state_holiday IS DISTINCT FROM lag(state_holiday) OVER w
            OR school_holiday IS DISTINCT FROM lag(school_holiday) OVER w AS starts
  FROM loads WINDOW w AS (PARTITION BY store_id, date ORDER BY loaded_at)
)
SELECT store_id, date, CAST(row_number() OVER v AS INTEGER) AS version_no, sales, customers, open, promo, state_holiday, school_holiday,
       loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to
FROM compared WHERE starts WINDOW v AS (PARTITION BY store_id, date ORDER BY loaded_at)
