-- The same summary of the raw competition distance.
SELECT count(CAST(CASE WHEN isnan(CAST(competition_distance AS DOUBLE)) THEN NULL ELSE competition_distance END AS DOUBLE)) AS count, avg(CAST(CASE WHEN isnan(CAST(competition_distance AS DOUBLE)) THEN NULL ELSE competition_distance END AS DOUBLE)) AS mean, stddev_samp(CAST(CASE WHEN isnan(CAST(competition_distance AS DOUBLE)) THEN NULL ELSE competition_distance END AS DOUBLE)) AS std, min(CAST(CASE WHEN isnan(CAST(competition_distance AS DOUBLE)) THEN NULL ELSE competition_distance END AS DOUBLE)) AS min, quantile_cont(CAST(CASE WHEN isnan(CAST(competition_distance AS DOUBLE)) THEN NULL ELSE competition_distance END AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(CASE WHEN isnan(CAST(competition_distance AS DOUBLE)) THEN NULL ELSE competition_distance END AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(CASE WHEN isnan(CAST(competition_distance AS DOUBLE)) THEN NULL ELSE competition_distance END AS DOUBLE), 0.75) AS q75, max(CAST(CASE WHEN isnan(CAST(competition_distance AS DOUBLE)) THEN NULL ELSE competition_distance END AS DOUBLE)) AS max FROM store_meta
