-- One row per ingestion object per environment with its attributes and field count.
SELECT ENV AS env, HIVE_TABLE_NAME AS "table", DESTINATION_TABLE_NAME AS destination, INGESTION_TYPE AS ingestion_type,
       PRIORITY AS priority, ENABLED AS enabled, IS_PARTITIONED AS partitioned, CAST(coalesce(len(FIELDS), 0) AS INTEGER) AS fields
FROM ingestion_specs
