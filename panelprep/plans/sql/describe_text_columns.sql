-- Non-null count, distinct values, most frequent value (ties to the smallest) and its frequency.
WITH v AS (
    SELECT 'store_days' AS t, 'store_id' AS c, store_id AS value FROM store_days
    UNION ALL SELECT 'store_days' AS t, 'state_holiday' AS c, state_holiday AS value FROM store_days
    UNION ALL SELECT 'horizon_days' AS t, 'state_holiday' AS c, state_holiday AS value FROM horizon_days
    UNION ALL SELECT 'store_meta' AS t, 'store_type' AS c, store_type AS value FROM store_meta
    UNION ALL SELECT 'store_meta' AS t, 'assortment' AS c, assortment AS value FROM store_meta
), f AS (
  SELECT t, c, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY t, c, value
), s AS (
  SELECT t, c, sum(n) AS cnt, count(*) AS nu FROM f GROUP BY t, c
), r AS (
  SELECT t, c, value, n, row_number() OVER (PARTITION BY t, c ORDER BY n DESC, value) AS rn FROM f
), cols(t, c) AS (VALUES ('store_days', 'store_id'), ('store_days', 'state_holiday'), ('horizon_days', 'state_holiday'), ('store_meta', 'store_type'), ('store_meta', 'assortment'))
SELECT cols.t AS table_name, cols.c AS column_name, CAST(coalesce(s.cnt, 0) AS BIGINT) AS count,
       CAST(coalesce(s.nu, 0) AS BIGINT) AS n_unique, r.value AS top, CAST(r.n AS BIGINT) AS freq
FROM cols LEFT JOIN s ON cols.t = s.t AND cols.c = s.c
LEFT JOIN r ON cols.t = r.t AND cols.c = r.c AND r.rn = 1
