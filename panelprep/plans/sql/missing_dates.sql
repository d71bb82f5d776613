-- Calendar days absent between each store's own first and last date.
WITH c AS (
  SELECT store_id, min(date) AS s, max(date) AS e FROM store_days
  WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY store_id
), cal AS (
  SELECT store_id, CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM c
)
SELECT store_id, d AS missing_date FROM cal
EXCEPT
SELECT store_id, date FROM store_days
