-- Correlation of each variable with sales, ranked by signed value, nulls last.
WITH j AS (
  SELECT m.store_type, CAST(s.sales AS DOUBLE) AS sales, CAST(s.customers AS DOUBLE) AS customers,
         CAST(s.promo AS DOUBLE) AS promo, CAST(s.school_holiday AS DOUBLE) AS school_holiday,
         CASE WHEN isnan(m.competition_distance) THEN NULL ELSE m.competition_distance END AS competition_distance
  FROM store_days s LEFT JOIN store_meta m ON s.store_id = m.store_id
), c AS (
  SELECT 'sales' AS column_name, regr_sxy(sales, sales) / nullif(sqrt(regr_sxx(sales, sales) * regr_syy(sales, sales)), 0) AS corr FROM j
  UNION ALL
  SELECT 'customers' AS column_name, regr_sxy(customers, sales) / nullif(sqrt(regr_sxx(customers, sales) * regr_syy(customers, sales)), 0) AS corr FROM j
  UNION ALL
  SELECT 'promo' AS column_name, regr_sxy(promo, sales) / nullif(sqrt(regr_sxx(promo, sales) * regr_syy(promo, sales)), 0) AS corr FROM j
  UNION ALL
  SELECT 'school_holiday' AS column_name, regr_sxy(school_holiday, sales) / nullif(sqrt(regr_sxx(school_holiday, sales) * regr_syy(school_holiday, sales)), 0) AS corr FROM j
  UNION ALL
  SELECT 'competition_distance' AS column_name, regr_sxy(competition_distance, sales) / nullif(sqrt(regr_sxx(competition_distance, sales) * regr_syy(competition_distance, sales)), 0) AS corr FROM j
)
SELECT column_name, corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name) AS INTEGER) AS rank FROM c
