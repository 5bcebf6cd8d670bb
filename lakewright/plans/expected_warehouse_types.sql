-- Every source catalog column with the warehouse type its dialect's rules give, or unmapped.
SELECT env, dialect, table_name, field_name, type, length, CASE dialect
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
  END AS expected, (CASE dialect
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
  END) IS NOT NULL AS mapped
FROM source_catalog
