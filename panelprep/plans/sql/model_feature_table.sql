-- History and horizon with store attributes and features known 42 days ahead.
WITH latest AS (
  SELECT * FROM store_days
  QUALIFY row_number() OVER (PARTITION BY store_id, date
                             ORDER BY loaded_at DESC NULLS LAST, sales DESC NULLS LAST, customers DESC NULLS LAST, open DESC NULLS LAST,
                                      promo DESC NULLS LAST, state_holiday DESC NULLS LAST, school_holiday DESC NULLS LAST) = 1
), planned AS (
  SELECT * FROM horizon_days h
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.store_id = h.store_id AND l.date = h.date)
  QUALIFY row_number() OVER (PARTITION BY store_id, date
                             ORDER BY open DESC NULLS LAST, promo DESC NULLS LAST, state_holiday DESC NULLS LAST, school_holiday DESC NULLS LAST) = 1
), days AS (
  SELECT 'history' AS dataset, store_id, date, sales, open, promo, state_holiday, school_holiday FROM latest
  UNION ALL
  SELECT 'future', store_id, date, NULL, open, promo, state_holiday, school_holiday FROM planned
), filled AS (
  SELECT store_id, store_type, assortment,
         coalesce(CASE WHEN isnan(competition_distance) THEN NULL ELSE competition_distance END,
                  (SELECT median(competition_distance) FROM store_meta WHERE NOT isnan(competition_distance))) AS competition_distance
  FROM store_meta
), attributes AS (
  SELECT * FROM filled
  QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY store_type NULLS LAST, assortment NULLS LAST, competition_distance NULLS LAST) = 1
), promoted AS (
  -- days of one unbroken run share the difference between their date and their number
  SELECT store_id, date, date - CAST(row_number() OVER (PARTITION BY store_id ORDER BY date) AS INTEGER) AS run FROM days WHERE promo = 1
), runs AS (
  SELECT store_id, date, row_number() OVER (PARTITION BY store_id, run ORDER BY date) AS promo_run FROM promoted
), habits AS (
  SELECT d.store_id, d.date, avg(e.sales) AS weekday_mean
  FROM days d JOIN days e ON e.store_id = d.store_id AND e.date BETWEEN d.date - 182 AND d.date - 42 AND isodow(e.date) = isodow(d.date)
  WHERE e.dataset = 'history' AND e.open = 1
  GROUP BY d.store_id, d.date
), holidays AS (
  SELECT store_id, date FROM days WHERE state_holiday <> '0'
), next_holidays AS (
  SELECT d.store_id, d.date, min(h.date) AS next_date FROM days d JOIN holidays h ON h.store_id = d.store_id AND h.date > d.date GROUP BY d.store_id, d.date
)
SELECT d.dataset, d.store_id, d.date, d.sales, d.open, d.promo, d.state_holiday, d.school_holiday, a.store_type, a.assortment, a.competition_distance,
       e.sales AS sales_42, w.weekday_mean, CAST(coalesce(r.promo_run, 0) AS INTEGER) AS promo_run, CAST(n.next_date - d.date AS INTEGER) AS days_to_holiday
FROM days d
LEFT JOIN attributes a ON a.store_id = d.store_id
LEFT JOIN days e ON e.store_id = d.store_id AND e.date = d.date - 42
LEFT JOIN habits w ON w.store_id = d.store_id AND w.date = d.date
LEFT JOIN runs r ON r.store_id = d.store_id AND r.date = d.date
LEFT JOIN next_holidays n ON n.store_id = d.store_id AND n.date = d.date
