-- Share of each value among non-null rows, with half-even rounding to 4 digits.
WITH v AS (
    SELECT 'store_days' AS t, 'open' AS c, CAST(open AS VARCHAR) AS value FROM store_days
    UNION ALL SELECT 'store_days' AS t, 'promo' AS c, CAST(promo AS VARCHAR) AS value FROM store_days
    UNION ALL SELECT 'store_days' AS t, 'state_holiday' AS c, CAST(state_holiday AS VARCHAR) AS value FROM store_days
    UNION ALL SELECT 'store_days' AS t, 'school_holiday' AS c, CAST(school_holiday AS VARCHAR) AS value FROM store_days
    UNION ALL SELECT 'horizon_days' AS t, 'open' AS c, CAST(open AS VARCHAR) AS value FROM horizon_days
    UNION ALL SELECT 'horizon_days' AS t, 'promo' AS c, CAST(promo AS VARCHAR) AS value FROM horizon_days
    UNION ALL SELECT 'horizon_days' AS t, 'state_holiday' AS c, CAST(state_holiday AS VARCHAR) AS value FROM horizon_days
    UNION ALL SELECT 'horizon_days' AS t, 'school_holiday' AS c, CAST(school_holiday AS VARCHAR) AS value FROM horizon_days
    UNION ALL SELECT 'store_meta' AS t, 'store_type' AS c, CAST(store_type AS VARCHAR) AS value FROM store_meta
    UNION ALL SELECT 'store_meta' AS t, 'assortment' AS c, CAST(assortment AS VARCHAR) AS value FROM store_meta
), f AS (
  SELECT t, c, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY t, c, value
), s AS (
  SELECT t, c, value, CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY t, c) AS DOUBLE) AS share FROM f
)
SELECT t AS table_name, c AS column_name, value, share,
       round_even(share * 10000, 0) / 10000 AS share_4, round_even(share * 10000, 0) / 100 AS percent
FROM s
