-- Rows per value of each flag and code column; nulls only for the history holiday code.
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
  SELECT t, c, value, count(*) AS n FROM v GROUP BY t, c, value
)
SELECT t AS table_name, c AS column_name, value, n AS n_rows,
       CAST(row_number() OVER (PARTITION BY t, c ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM f WHERE value IS NOT NULL OR (t = 'store_days' AND c = 'state_holiday')
