-- Every spec field in line with its source column, and fields for source columns that are new.
WITH fields AS (
  SELECT env, "table", lower(regexp_extract(TABLE_QUERY, '(?i)\bfrom\s+([^\s;,)]+)', 1)) AS source_key,
         f.COLUMN_ORDER AS column_order, f.HIVE_NAME AS hive_name, f.SOURCE_NAME AS source_name, f.DATA_TYPE AS data_type,
         CASE WHEN json_valid(f.MISC) THEN json_extract_string(f.MISC, '$.API_NAME') END AS api_name
  FROM (SELECT ENV AS env, HIVE_TABLE_NAME AS "table", TABLE_QUERY, unnest(FIELDS) AS f FROM ingestion_specs)
),
cat AS (
  SELECT *, lower(table_name) AS source_key, lower(field_name) AS field_key, CASE dialect
    WHEN 'postgresql' THEN CASE
      WHEN type = 'character varying' THEN 'varchar(' || (coalesce(length, 0) * 4) || ')'
      WHEN type = 'text' THEN 'long varchar(65000)'
      WHEN type = 'integer' THEN 'bigint'
      WHEN type = 'double precision' THEN 'float'
      WHEN type IN ('date', 'timestamp without time zone') THEN 'timestamp'
      WHEN type = 'boolean' THEN 'boolean' END
    WHEN 'oracle' THEN CASE
      WHEN type = 'NUMBER' THEN 'bigint'
      WHEN type IN ('CHAR', 'VARCHAR2', 'NVARCHAR2') THEN 'varchar'
      WHEN type IN ('DATE', 'TIMESTAMP(0) WITH LOCAL TIME ZONE', 'TIMESTAMP(3) WITH LOCAL TIME ZONE', 'TIMESTAMP(6) WITH LOCAL TIME ZONE') THEN 'timestamp' END
    WHEN 'crm_api' THEN CASE
      WHEN type = 'string' THEN 'varchar(' || (coalesce(length, 0) * 4) || ')'
      WHEN type IN ('id', 'int') THEN 'bigint'
      WHEN type IN ('double', 'currency') THEN 'float'
      WHEN type IN ('date', 'datetime') THEN 'timestamp'
      WHEN type = 'boolean' THEN 'boolean'
      WHEN type = 'textarea' THEN 'long varchar(65000)'
      WHEN type = 'reference' THEN 'varchar(72)'
      WHEN type = 'phone' THEN 'varchar(160)'
      WHEN type = 'email' THEN 'varchar(400)'
      WHEN type = 'url' THEN 'varchar(1000)'
      WHEN type = 'picklist' THEN 'varchar(1020)'
      WHEN type = 'multipicklist' THEN 'varchar(16396)' END
  END AS expected FROM source_catalog
),
objects AS (
  SELECT DISTINCT ENV AS env, HIVE_TABLE_NAME AS "table", lower(regexp_extract(TABLE_QUERY, '(?i)\bfrom\s+([^\s;,)]+)', 1)) AS source_key
  FROM ingestion_specs
),
maxo AS (SELECT env, "table", max(column_order) AS max_order FROM fields GROUP BY ALL),
newc AS (
  SELECT o.env, o."table", lower(c.field_name) AS hive_name, c.field_name AS source_name,
         coalesce(c.expected, 'unmapped') AS data_type,
         CAST(coalesce(mx.max_order, 0) + row_number() OVER (PARTITION BY o.env, o."table" ORDER BY c.ordinal, c.field_name) AS INTEGER) AS column_order
  FROM objects o JOIN cat c ON c.env = o.env AND c.source_key = o.source_key
  LEFT JOIN maxo mx ON mx.env = o.env AND mx."table" = o."table"
  WHERE NOT EXISTS (SELECT 1 FROM fields f WHERE f.env = o.env AND f."table" = o."table" AND lower(f.source_name) = c.field_key)
),
columns AS (
  SELECT env, source_key, field_key, arg_min(field_name, ordinal) AS field_name, arg_min({'e': expected}, ordinal).e AS expected
  FROM cat GROUP BY ALL
),
old AS (
  SELECT f.*, coalesce(NOT f.is_null, true) AS enabled FROM (
    SELECT env, "table", lower(regexp_extract(TABLE_QUERY, '(?i)\bfrom\s+([^\s;,)]+)', 1)) AS source_key, f.COLUMN_ORDER AS column_order,
           f.HIVE_NAME AS hive_name, f.SOURCE_NAME AS source_name, f.DATA_TYPE AS data_type, f.IS_NULL AS is_null
    FROM (SELECT ENV AS env, HIVE_TABLE_NAME AS "table", TABLE_QUERY, unnest(FIELDS) AS f FROM ingestion_specs)
  ) f
),
matched AS (
  SELECT o.*, o.enabled AND EXISTS (SELECT 1 FROM columns c WHERE c.env = o.env AND c.source_key = o.source_key) AS open,
         s.field_name AS by_source, h.field_name AS by_hive, CASE WHEN s.field_name IS NOT NULL THEN s.expected ELSE h.expected END AS expected
  FROM old o LEFT JOIN columns s ON s.env = o.env AND s.source_key = o.source_key AND s.field_key = lower(o.source_name)
  LEFT JOIN columns h ON h.env = o.env AND h.source_key = o.source_key AND h.field_key = lower(o.hive_name)
),
renewed AS (
  SELECT env, "table", hive_name, column_order, source_name AS old_name, data_type AS old_type, open,
         CASE WHEN open AND by_source IS NULL AND by_hive IS NOT NULL THEN by_hive ELSE source_name END AS source_name,
         CASE WHEN open THEN coalesce(expected, data_type) ELSE data_type END AS data_type,
         enabled AND NOT (open AND by_source IS NULL AND by_hive IS NULL) AS enabled,
         open AND by_source IS NULL AND by_hive IS NULL AS lost
  FROM matched
)
SELECT env, "table", hive_name, source_name, data_type, column_order, enabled,
       CASE WHEN lost THEN 'disabled' WHEN source_name IS DISTINCT FROM old_name OR data_type IS DISTINCT FROM old_type THEN 'changed' ELSE 'kept' END AS change
FROM renewed
UNION ALL
SELECT env, "table", hive_name, source_name, data_type, column_order, true, 'added' FROM newc n
WHERE data_type != 'unmapped' AND NOT EXISTS (SELECT 1 FROM old o WHERE o.env = n.env AND o."table" = n."table" AND lower(o.hive_name) = n.hive_name)
