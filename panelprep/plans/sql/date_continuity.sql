-- Per store: span, days present, days expected and days missing.
WITH cont AS (
  SELECT store_id, min(date) AS start_date, max(date) AS end_date, count(DISTINCT date) AS actual_days,
         CAST(max(date) - min(date) + 1 AS BIGINT) AS expected_days,
         CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days
  FROM store_days WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY store_id
)
SELECT * FROM cont
