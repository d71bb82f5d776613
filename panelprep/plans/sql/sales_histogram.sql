-- Counts of sales in 50 equal-width bins from min to max; the last bin includes the max.
WITH v AS (
  SELECT CAST(sales AS DOUBLE) AS x FROM store_days WHERE sales IS NOT NULL
), e AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v HAVING count(*) > 0
), b AS (
  SELECT least(CAST(floor((x - lo) * 50.0 / (hi - lo)) AS INTEGER), 49) AS bin, count(*) AS n FROM v, e GROUP BY 1
), bins AS (
  SELECT CAST(range AS INTEGER) AS bin FROM range(50)
)
SELECT bins.bin, lo + bins.bin * ((hi - lo) / 50.0) AS lower, lo + (bins.bin + 1) * ((hi - lo) / 50.0) AS upper,
       CAST(coalesce(b.n, 0) AS BIGINT) AS count
FROM bins CROSS JOIN e LEFT JOIN b ON bins.bin = b.bin
