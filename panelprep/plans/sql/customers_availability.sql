-- Horizon rows lacking customers.
SELECT CAST(count(*) FILTER (WHERE customers IS NULL) AS BIGINT) AS missing, count(*) AS total,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE customers IS NULL) / count(*) END AS missing_share
FROM horizon_days
