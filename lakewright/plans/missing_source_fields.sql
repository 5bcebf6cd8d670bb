-- Configured source names and API names that the matched source table lacks.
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
)
SELECT env, "table", hive_name, checked, value FROM missing
