-- Exact quartiles, fences, whiskers and outlier counts of sales (whis = 1.5).
WITH v AS (
  SELECT CAST(sales AS DOUBLE) AS x FROM store_days WHERE sales IS NOT NULL
), q AS (
  SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v
), f AS (
  SELECT q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q
)
SELECT q1, median, q3, iqr, low_fence, high_fence,
       CASE WHEN q1 IS NULL THEN NULL ELSE least(q1, coalesce((SELECT min(x) FROM v WHERE x >= low_fence), q1)) END AS lower_whisker,
       CASE WHEN q3 IS NULL THEN NULL ELSE greatest(q3, coalesce((SELECT max(x) FROM v WHERE x <= high_fence), q3)) END AS upper_whisker,
       (SELECT count(*) FROM v WHERE x < low_fence) AS n_low,
       (SELECT count(*) FROM v WHERE x > high_fence) AS n_high
FROM f
