-- Latest history per store with every calendar day of its span, absent days flagged.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *,
           row_number() OVER (PARTITION BY store_id, date
                              ORDER BY loaded_at DESC NULLS LAST, sales DESC NULLS LAST, customers DESC NULLS LAST,
                                       open DESC NULLS LAST, promo DESC NULLS LAST, state_holiday DESC NULLS LAST,
                                       school_holiday DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY store_id, date) AS n_versions
    FROM store_days
  ) WHERE rn = 1
), c AS (
  SELECT store_id, min(date) AS s, max(date) AS e FROM latest
  WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY store_id
), cal AS (
  SELECT store_id, CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM c
)
SELECT cal.store_id, cal.d AS date, l.date IS NULL AS is_missing, l.sales, l.customers, l.open, l.promo,
       l.state_holiday, l.school_holiday
FROM cal LEFT JOIN latest l ON cal.store_id = l.store_id AND cal.d = l.date
