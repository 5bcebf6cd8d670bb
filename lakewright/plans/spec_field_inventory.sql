-- One row per configured field with order, names, type, enabled flag and the API name from its options.
SELECT env, "table", f.COLUMN_ORDER AS column_order, f.HIVE_NAME AS hive_name, f.SOURCE_NAME AS source_name,
       f.DESTINATION_NAME AS destination_name, f.DATA_TYPE AS data_type, f.INGESTION_TYPE AS ingestion_type,
       NOT coalesce(f.IS_NULL, false) AS enabled,
       CASE WHEN json_valid(f.MISC) THEN json_extract_string(f.MISC, '$.API_NAME') END AS api_name
FROM (SELECT ENV AS env, HIVE_TABLE_NAME AS "table", unnest(FIELDS) AS f FROM ingestion_specs)
