-- Rejected delivery lines with the first reason they fail.
WITH l AS (
  SELECT line_id, file_name, line_no, line, received_at,
         regexp_replace(CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END, '\r$', '') AS text
  FROM feed_lines
), h AS (
  SELECT file_name, list_transform(string_split(text, ','), lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN substring(f, 2, length(f) - 2) ELSE f END) AS header FROM l WHERE line_no = 1
), d AS (
  SELECT l.*, h.header, list_transform(string_split(l.text, ','), lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"') THEN substring(f, 2, length(f) - 2) ELSE f END) AS fields
  FROM l LEFT JOIN h ON l.file_name = h.file_name
  WHERE l.line_no <> 1 AND l.text <> ''
), b AS (
  SELECT *,
         CASE WHEN (CASE WHEN coalesce(list_position(header, 'store_id'), 0) > 0 THEN fields[list_position(header, 'store_id')] END) IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN NULL ELSE (CASE WHEN coalesce(list_position(header, 'store_id'), 0) > 0 THEN fields[list_position(header, 'store_id')] END) END AS r_store_id,
         CASE WHEN (CASE WHEN coalesce(list_position(header, 'date'), 0) > 0 THEN fields[list_position(header, 'date')] END) IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN NULL ELSE (CASE WHEN coalesce(list_position(header, 'date'), 0) > 0 THEN fields[list_position(header, 'date')] END) END AS r_date,
         CASE WHEN (CASE WHEN coalesce(list_position(header, 'sales'), 0) > 0 THEN fields[list_position(header, 'sales')] END) IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN NULL ELSE trim(CASE WHEN coalesce(list_position(header, 'sales'), 0) > 0 THEN fields[list_position(header, 'sales')] END) END AS r_sales,
         CASE WHEN (CASE WHEN coalesce(list_position(header, 'customers'), 0) > 0 THEN fields[list_position(header, 'customers')] END) IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN NULL ELSE trim(CASE WHEN coalesce(list_position(header, 'customers'), 0) > 0 THEN fields[list_position(header, 'customers')] END) END AS r_customers,
         CASE WHEN (CASE WHEN coalesce(list_position(header, 'open'), 0) > 0 THEN fields[list_position(header, 'open')] END) IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN NULL ELSE trim(CASE WHEN coalesce(list_position(header, 'open'), 0) > 0 THEN fields[list_position(header, 'open')] END) END AS r_open,
         CASE WHEN (CASE WHEN coalesce(list_position(header, 'promo'), 0) > 0 THEN fields[list_position(header, 'promo')] END) IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN NULL ELSE trim(CASE WHEN coalesce(list_position(header, 'promo'), 0) > 0 THEN fields[list_position(header, 'promo')] END) END AS r_promo,
         CASE WHEN (CASE WHEN coalesce(list_position(header, 'state_holiday'), 0) > 0 THEN fields[list_position(header, 'state_holiday')] END) IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN NULL ELSE (CASE WHEN coalesce(list_position(header, 'state_holiday'), 0) > 0 THEN fields[list_position(header, 'state_holiday')] END) END AS r_state_holiday,
         CASE WHEN (CASE WHEN coalesce(list_position(header, 'school_holiday'), 0) > 0 THEN fields[list_position(header, 'school_holiday')] END) IN ('', 'NA', 'N/A', 'null', 'NaN', 'None') THEN NULL ELSE trim(CASE WHEN coalesce(list_position(header, 'school_holiday'), 0) > 0 THEN fields[list_position(header, 'school_holiday')] END) END AS r_school_holiday
  FROM d
), p AS (
  SELECT *,
         CASE WHEN header IS NULL OR len(fields) <> len(header) THEN 'field_count'
              WHEN r_store_id IS NULL OR r_date IS NULL THEN 'missing_key'
              WHEN NOT (regexp_full_match(r_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(r_date, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
              WHEN (r_sales IS NOT NULL AND NOT (regexp_full_match(r_sales, '[0-9]+') AND TRY_CAST(r_sales AS BIGINT) IS NOT NULL))
                OR (r_customers IS NOT NULL AND NOT (regexp_full_match(r_customers, '[0-9]+') AND TRY_CAST(r_customers AS BIGINT) IS NOT NULL))
                OR (r_open IS NOT NULL AND r_open NOT IN ('0', '1', '0.0', '1.0'))
                OR (r_promo IS NOT NULL AND r_promo NOT IN ('0', '1', '0.0', '1.0'))
                OR (r_school_holiday IS NOT NULL AND r_school_holiday NOT IN ('0', '1', '0.0', '1.0')) THEN 'bad_number'
         END AS reason
  FROM b
), accepted AS (
  SELECT file_name, line_no, r_store_id AS store_id, CAST(strptime(r_date, '%Y-%m-%d') AS DATE) AS date,
         CAST(r_sales AS BIGINT) AS sales, CAST(r_customers AS BIGINT) AS customers,
         CAST(CAST(r_open AS DOUBLE) AS INTEGER) AS open, CAST(CAST(r_promo AS DOUBLE) AS INTEGER) AS promo,
         r_state_holiday AS state_holiday, CAST(CAST(r_school_holiday AS DOUBLE) AS INTEGER) AS school_holiday,
         received_at
  FROM p WHERE reason IS NULL
)
SELECT line_id, file_name, line_no, line, reason FROM p WHERE reason IS NOT NULL
