-- Sales per open day by store type and distance to the nearest competitor.
WITH latest AS (
  SELECT * FROM store_days
  QUALIFY row_number() OVER (PARTITION BY store_id, date
                             ORDER BY loaded_at DESC NULLS LAST, sales DESC NULLS LAST, customers DESC NULLS LAST,
                                      open DESC NULLS LAST, promo DESC NULLS LAST, state_holiday DESC NULLS LAST,
                                      school_holiday DESC NULLS LAST) = 1
), stores AS (
  SELECT * FROM store_meta
  QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY store_type NULLS LAST, assortment NULLS LAST, competition_distance NULLS LAST) = 1
), bands(band, band_from, band_to) AS (
  VALUES (1, 0.0::DOUBLE, 1000.0::DOUBLE), (2, 1000, 2000), (3, 2000, 5000), (4, 5000, 10000), (5, 10000, 20000), (6, 20000, NULL)
)
SELECT store_type, band, band_from, band_to, count(DISTINCT store_id) AS n_stores, count(*) AS open_days, avg(sales) AS mean_sales
FROM latest JOIN stores USING (store_id)
JOIN bands ON competition_distance >= band_from AND (band_to IS NULL OR competition_distance < band_to)
WHERE open = 1 AND sales IS NOT NULL
GROUP BY ALL
