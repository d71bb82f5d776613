-- Filled horizon rows with the distance-filled store attributes left-joined.
WITH fh AS (
  SELECT store_id, date, customers, CASE WHEN open IS NULL AND store_id IN ('store_1') THEN 1 ELSE open END AS open,
         promo, state_holiday, school_holiday
  FROM horizon_days
), filled AS (
  SELECT store_id, store_type, assortment,
         coalesce(CASE WHEN isnan(competition_distance) THEN NULL ELSE competition_distance END,
                  (SELECT median(competition_distance) FROM store_meta WHERE NOT isnan(competition_distance))) AS competition_distance
  FROM store_meta
)
SELECT h.store_id, h.date, h.customers, h.open, h.promo, h.state_holiday, h.school_holiday,
       f.store_type, f.assortment, f.competition_distance
FROM fh h LEFT JOIN filled f ON h.store_id = f.store_id
