-- Per environment and object: whether the source table is in the catalog, and counts of missing fields,
-- drifted types and new source columns.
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
missing AS (
  SELECT env, "table", hive_name, source_key, checked, value FROM (
    SELECT env, "table", hive_name, source_key, 'source_name' AS checked, source_name AS value FROM fields
    UNION ALL
    SELECT env, "table", hive_name, source_key, 'api_name', api_name FROM fields WHERE api_name IS NOT NULL
  ) c
  WHERE NOT EXISTS (SELECT 1 FROM cat WHERE cat.env = c.env AND cat.source_key = c.source_key AND cat.field_key = lower(c.value))
),
drift AS (
  SELECT f.env, f."table", f.hive_name, f.data_type AS configured, c.expected, c.type AS source_type, c.length AS source_length
  FROM fields f JOIN cat c ON c.env = f.env AND c.source_key = f.source_key AND c.field_key = lower(f.source_name)
  WHERE c.expected IS NULL OR f.data_type IS DISTINCT FROM c.expected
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
found AS (SELECT DISTINCT env, source_key FROM cat)
SELECT o.env, o."table", EXISTS (SELECT 1 FROM found WHERE found.env = o.env AND found.source_key = o.source_key) AS catalog_found,
  (SELECT count(*) FROM missing m WHERE m.env = o.env AND m."table" = o."table") AS missing,
  (SELECT count(*) FROM drift d WHERE d.env = o.env AND d."table" = o."table") AS drifted,
  (SELECT count(*) FROM newc n WHERE n.env = o.env AND n."table" = o."table") AS new_columns
FROM (SELECT ENV AS env, HIVE_TABLE_NAME AS "table", lower(regexp_extract(TABLE_QUERY, '(?i)\bfrom\s+([^\s;,)]+)', 1)) AS source_key FROM ingestion_specs) o
