-- Per store: span, open days and sales of the latest history, with filled attributes.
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
), filled AS (
  SELECT store_id, store_type, assortment,
         coalesce(CASE WHEN isnan(competition_distance) THEN NULL ELSE competition_distance END,
                  (SELECT median(competition_distance) FROM store_meta WHERE NOT isnan(competition_distance))) AS competition_distance
  FROM store_meta
), attrs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY store_type NULLS LAST, assortment NULLS LAST,
                                                          competition_distance NULLS LAST) AS rn
    FROM filled
  ) WHERE rn = 1
), g AS (
  SELECT store_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
         CAST(count(*) FILTER (WHERE open = 1) AS BIGINT) AS open_days, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales,
         avg(CASE WHEN open = 1 THEN sales END) AS mean_open_sales
  FROM latest WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT g.*, a.store_type, a.assortment, a.competition_distance FROM g LEFT JOIN attrs a ON g.store_id = a.store_id
