-- Expected against actual column types, the actual ones mapped to Spark type names.
WITH expected(table_name, column_name, expected_type) AS (VALUES
  ('store_days', 'store_id', 'string'),
  ('store_days', 'date', 'date'),
  ('store_days', 'sales', 'bigint'),
  ('store_days', 'customers', 'bigint'),
  ('store_days', 'open', 'int'),
  ('store_days', 'promo', 'int'),
  ('store_days', 'state_holiday', 'string'),
  ('store_days', 'school_holiday', 'int'),
  ('store_days', 'loaded_at', 'timestamp'),
  ('horizon_days', 'store_id', 'string'),
  ('horizon_days', 'date', 'date'),
  ('horizon_days', 'customers', 'bigint'),
  ('horizon_days', 'open', 'int'),
  ('horizon_days', 'promo', 'int'),
  ('horizon_days', 'state_holiday', 'string'),
  ('horizon_days', 'school_holiday', 'int'),
  ('store_meta', 'store_id', 'string'),
  ('store_meta', 'store_type', 'string'),
  ('store_meta', 'assortment', 'string'),
  ('store_meta', 'competition_distance', 'double'),
  ('feed_lines', 'line_id', 'bigint'),
  ('feed_lines', 'file_name', 'string'),
  ('feed_lines', 'line_no', 'int'),
  ('feed_lines', 'line', 'string'),
  ('feed_lines', 'received_at', 'timestamp')
), actual AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(data_type) END AS actual_type
  FROM information_schema.columns
  WHERE table_name IN ('store_days', 'horizon_days', 'store_meta', 'feed_lines')
)
SELECT coalesce(e.table_name, a.table_name) AS table_name, coalesce(e.column_name, a.column_name) AS column_name,
       e.expected_type, a.actual_type,
       coalesce(e.expected_type = a.actual_type, false) AS ok
FROM expected e FULL OUTER JOIN actual a ON e.table_name = a.table_name AND e.column_name = a.column_name
