-- History rows with the distance-filled store attributes left-joined on the exact store id.
WITH filled AS (
  SELECT store_id, store_type, assortment,
         coalesce(CASE WHEN isnan(competition_distance) THEN NULL ELSE competition_distance END,
                  (SELECT median(competition_distance) FROM store_meta WHERE NOT isnan(competition_distance))) AS competition_distance
  FROM store_meta
)
SELECT s.store_id, s.date, s.sales, s.customers, s.open, s.promo, s.state_holiday, s.school_holiday, s.loaded_at,
       f.store_type, f.assortment, f.competition_distance
FROM store_days s LEFT JOIN filled f ON s.store_id = f.store_id
