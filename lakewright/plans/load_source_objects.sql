-- Rows, filled values and rejected values of every field of the enabled source objects.
WITH fields AS (
  SELECT ENV AS env, HIVE_TABLE_NAME AS "table", lower(regexp_extract(TABLE_QUERY, '(?i)\bfrom\s+([^\s;,)]+)', 1)) AS source_key, unnest(FIELDS) AS f
  FROM ingestion_specs WHERE ENABLED
), totals AS (
  SELECT env, lower(table_name) AS source_key, count(*) AS n FROM source_rows GROUP BY ALL
), cells AS (
  SELECT env, lower(table_name) AS source_key, unnest(cells) AS c FROM source_rows
), texts AS (
  SELECT env, source_key, lower(c.name) AS name, c.value AS text, trim(c.value, E' \t\n\x0b\x0c\r') AS t FROM cells WHERE c.value IS NOT NULL
), checked AS (
  SELECT f.env, f."table", f.f.HIVE_NAME AS hive_name, f.source_key, t.text, CASE
    WHEN f.f.DATA_TYPE = 'bigint' THEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(split_part(t, '.', 1) AS BIGINT) IS NOT NULL
    WHEN f.f.DATA_TYPE = 'float' THEN regexp_full_match(lower(t), '[+-]?(nan|infinity)')
      OR regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(t AS DOUBLE)), false)
    WHEN f.f.DATA_TYPE = 'boolean' THEN lower(t) IN ('true', 'false')
    WHEN f.f.DATA_TYPE = 'timestamp' THEN regexp_full_match(t, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d\.\d{3}Z)?') AND TRY_CAST(t AS TIMESTAMP) IS NOT NULL
    ELSE true END AS good
  FROM fields f LEFT JOIN texts t
    ON t.env = f.env AND t.source_key = f.source_key AND t.name = lower(f.f.SOURCE_NAME) AND NOT coalesce(f.f.IS_NULL, false)
)
SELECT env, "table", hive_name, coalesce(any_value(n), 0) AS rows,
       count(text) FILTER (good) AS filled, count(text) FILTER (NOT good) AS rejected
FROM checked LEFT JOIN totals USING (env, source_key) GROUP BY env, "table", hive_name
