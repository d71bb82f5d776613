-- Pearson correlation of every ordered pair over pairwise complete joined rows.
WITH j AS (
  SELECT m.store_type, CAST(s.sales AS DOUBLE) AS sales, CAST(s.customers AS DOUBLE) AS customers,
         CAST(s.promo AS DOUBLE) AS promo, CAST(s.school_holiday AS DOUBLE) AS school_holiday,
         CASE WHEN isnan(m.competition_distance) THEN NULL ELSE m.competition_distance END AS competition_distance
  FROM store_days s LEFT JOIN store_meta m ON s.store_id = m.store_id
)
SELECT 'sales' AS col_a, 'sales' AS col_b, regr_sxy(sales, sales) / nullif(sqrt(regr_sxx(sales, sales) * regr_syy(sales, sales)), 0) AS corr FROM j
UNION ALL
SELECT 'sales' AS col_a, 'customers' AS col_b, regr_sxy(customers, sales) / nullif(sqrt(regr_sxx(customers, sales) * regr_syy(customers, sales)), 0) AS corr FROM j
UNION ALL
SELECT 'sales' AS col_a, 'promo' AS col_b, regr_sxy(promo, sales) / nullif(sqrt(regr_sxx(promo, sales) * regr_syy(promo, sales)), 0) AS corr FROM j
UNION ALL
SELECT 'sales' AS col_a, 'school_holiday' AS col_b, regr_sxy(school_holiday, sales) / nullif(sqrt(regr_sxx(school_holiday, sales) * regr_syy(school_holiday, sales)), 0) AS corr FROM j
UNION ALL
SELECT 'sales' AS col_a, 'competition_distance' AS col_b, regr_sxy(competition_distance, sales) / nullif(sqrt(regr_sxx(competition_distance, sales) * regr_syy(competition_distance, sales)), 0) AS corr FROM j
UNION ALL
SELECT 'customers' AS col_a, 'sales' AS col_b, regr_sxy(sales, customers) / nullif(sqrt(regr_sxx(sales, customers) * regr_syy(sales, customers)), 0) AS corr FROM j
UNION ALL
SELECT 'customers' AS col_a, 'customers' AS col_b, regr_sxy(customers, customers) / nullif(sqrt(regr_sxx(customers, customers) * regr_syy(customers, customers)), 0) AS corr FROM j
UNION ALL
SELECT 'customers' AS col_a, 'promo' AS col_b, regr_sxy(promo, customers) / nullif(sqrt(regr_sxx(promo, customers) * regr_syy(promo, customers)), 0) AS corr FROM j
UNION ALL
SELECT 'customers' AS col_a, 'school_holiday' AS col_b, regr_sxy(school_holiday, customers) / nullif(sqrt(regr_sxx(school_holiday, customers) * regr_syy(school_holiday, customers)), 0) AS corr FROM j
UNION ALL
SELECT 'customers' AS col_a, 'competition_distance' AS col_b, regr_sxy(competition_distance, customers) / nullif(sqrt(regr_sxx(competition_distance, customers) * regr_syy(competition_distance, customers)), 0) AS corr FROM j
UNION ALL
SELECT 'promo' AS col_a, 'sales' AS col_b, regr_sxy(sales, promo) / nullif(sqrt(regr_sxx(sales, promo) * regr_syy(sales, promo)), 0) AS corr FROM j
UNION ALL
SELECT 'promo' AS col_a, 'customers' AS col_b, regr_sxy(customers, promo) / nullif(sqrt(regr_sxx(customers, promo) * regr_syy(customers, promo)), 0) AS corr FROM j
UNION ALL
SELECT 'promo' AS col_a, 'promo' AS col_b, regr_sxy(promo, promo) / nullif(sqrt(regr_sxx(promo, promo) * regr_syy(promo, promo)), 0) AS corr FROM j
UNION ALL
SELECT 'promo' AS col_a, 'school_holiday' AS col_b, regr_sxy(school_holiday, promo) / nullif(sqrt(regr_sxx(school_holiday, promo) * regr_syy(school_holiday, promo)), 0) AS corr FROM j
UNION ALL
SELECT 'promo' AS col_a, 'competition_distance' AS col_b, regr_sxy(competition_distance, promo) / nullif(sqrt(regr_sxx(competition_distance, promo) * regr_syy(competition_distance, promo)), 0) AS corr FROM j
UNION ALL
SELECT 'school_holiday' AS col_a, 'sales' AS col_b, regr_sxy(sales, school_holiday) / nullif(sqrt(regr_sxx(sales, school_holiday) * regr_syy(sales, school_holiday)), 0) AS corr FROM j
UNION ALL
SELECT 'school_holiday' AS col_a, 'customers' AS col_b, regr_sxy(customers, school_holiday) / nullif(sqrt(regr_sxx(customers, school_holiday) * regr_syy(customers, school_holiday)), 0) AS corr FROM j
UNION ALL
SELECT 'school_holiday' AS col_a, 'promo' AS col_b, regr_sxy(promo, school_holiday) / nullif(sqrt(regr_sxx(promo, school_holiday) * regr_syy(promo, school_holiday)), 0) AS corr FROM j
UNION ALL
SELECT 'school_holiday' AS col_a, 'school_holiday' AS col_b, regr_sxy(school_holiday, school_holiday) / nullif(sqrt(regr_sxx(school_holiday, school_holiday) * regr_syy(school_holiday, school_holiday)), 0) AS corr FROM j
UNION ALL
SELECT 'school_holiday' AS col_a, 'competition_distance' AS col_b, regr_sxy(competition_distance, school_holiday) / nullif(sqrt(regr_sxx(competition_distance, school_holiday) * regr_syy(competition_distance, school_holiday)), 0) AS corr FROM j
UNION ALL
SELECT 'competition_distance' AS col_a, 'sales' AS col_b, regr_sxy(sales, competition_distance) / nullif(sqrt(regr_sxx(sales, competition_distance) * regr_syy(sales, competition_distance)), 0) AS corr FROM j
UNION ALL
SELECT 'competition_distance' AS col_a, 'customers' AS col_b, regr_sxy(customers, competition_distance) / nullif(sqrt(regr_sxx(customers, competition_distance) * regr_syy(customers, competition_distance)), 0) AS corr FROM j
UNION ALL
SELECT 'competition_distance' AS col_a, 'promo' AS col_b, regr_sxy(promo, competition_distance) / nullif(sqrt(regr_sxx(promo, competition_distance) * regr_syy(promo, competition_distance)), 0) AS corr FROM j
UNION ALL
SELECT 'competition_distance' AS col_a, 'school_holiday' AS col_b, regr_sxy(school_holiday, competition_distance) / nullif(sqrt(regr_sxx(school_holiday, competition_distance) * regr_syy(school_holiday, competition_distance)), 0) AS corr FROM j
UNION ALL
SELECT 'competition_distance' AS col_a, 'competition_distance' AS col_b, regr_sxy(competition_distance, competition_distance) / nullif(sqrt(regr_sxx(competition_distance, competition_distance) * regr_syy(competition_distance, competition_distance)), 0) AS corr FROM j
