-- Per store data-quality scorecard of the raw history.
WITH r AS (
  SELECT store_id, count(*) AS n_rows,
         count(*) FILTER (WHERE sales IS NULL) AS null_sales,
         count(*) FILTER (WHERE customers IS NULL) AS null_customers,
         count(*) FILTER (WHERE open IS NULL) AS null_open,
         count(*) FILTER (WHERE open = 0 AND (sales IS NULL OR sales <> 0)) AS closed_with_sales,
         count(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - date > 1) AS late_rows,
         count(DISTINCT date) AS dates,
         coalesce(max(date) - min(date) + 1 - count(DISTINCT date), 0) AS missing_days
  FROM store_days WHERE store_id IS NOT NULL GROUP BY store_id
), d AS (
  SELECT store_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM store_days) WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT r.store_id, r.n_rows, CAST(r.n_rows - d.distinct_rows AS BIGINT) AS duplicate_rows,
       CAST(r.n_rows - r.dates AS BIGINT) AS duplicate_keys,
       CAST(r.null_sales AS BIGINT) AS null_sales, CAST(r.null_customers AS BIGINT) AS null_customers,
       CAST(r.null_open AS BIGINT) AS null_open, CAST(r.closed_with_sales AS BIGINT) AS closed_with_sales,
       CAST(r.missing_days AS BIGINT) AS missing_days, CAST(r.late_rows AS BIGINT) AS late_rows,
       r.store_id IN (SELECT store_id FROM store_meta WHERE store_id IS NOT NULL) AS in_meta
FROM r JOIN d ON r.store_id = d.store_id
