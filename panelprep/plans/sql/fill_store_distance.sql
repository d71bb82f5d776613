-- Missing competition distance set to the exact median of known distances.
WITH filled AS (
  SELECT store_id, store_type, assortment,
         coalesce(CASE WHEN isnan(competition_distance) THEN NULL ELSE competition_distance END,
                  (SELECT median(competition_distance) FROM store_meta WHERE NOT isnan(competition_distance))) AS competition_distance
  FROM store_meta
)
SELECT * FROM filled
