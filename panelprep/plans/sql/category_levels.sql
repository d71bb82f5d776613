-- Sorted distinct levels and 0-based codes per categorical column.
WITH v AS (
    SELECT DISTINCT 'store_days' AS t, 'store_id' AS c, store_id AS level FROM store_days WHERE store_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'store_days' AS t, 'state_holiday' AS c, state_holiday AS level FROM store_days WHERE state_holiday IS NOT NULL
    UNION ALL SELECT DISTINCT 'horizon_days' AS t, 'store_id' AS c, store_id AS level FROM horizon_days WHERE store_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'horizon_days' AS t, 'state_holiday' AS c, state_holiday AS level FROM horizon_days WHERE state_holiday IS NOT NULL
    UNION ALL SELECT DISTINCT 'store_meta' AS t, 'store_id' AS c, store_id AS level FROM store_meta WHERE store_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'store_meta' AS t, 'store_type' AS c, store_type AS level FROM store_meta WHERE store_type IS NOT NULL
    UNION ALL SELECT DISTINCT 'store_meta' AS t, 'assortment' AS c, assortment AS level FROM store_meta WHERE assortment IS NOT NULL
)
SELECT t AS table_name, c AS column_name, level,
       CAST(row_number() OVER (PARTITION BY t, c ORDER BY level) - 1 AS INTEGER) AS code
FROM v
