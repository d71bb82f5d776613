-- Summary of horizon rows per store and the stores at the largest count.
WITH per AS (
  SELECT store_id, CAST(count(date) AS DOUBLE) AS n FROM horizon_days WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT count(*) AS n_stores, avg(n) AS mean, stddev_samp(n) AS std, min(n) AS min,
       quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50, quantile_cont(n, 0.75) AS q75, max(n) AS max,
       CAST(count(*) FILTER (WHERE n = (SELECT max(n) FROM per)) AS BIGINT) AS stores_at_max
FROM per
