-- One JSON notice (APPEND) per partition, and one without a spec for unpartitioned tables.
SELECT table_name, partition_spec,
  CASE WHEN partition_spec IS NULL THEN
    json_object('requestType', 'APPEND',
                'sourcePath', CASE WHEN starts_with(location, '/data') THEN substr(location, 6) ELSE location END,
                'schemaName', split_part(table_name, '.', 1), 'tableName', split_part(table_name, '.', -1))
  ELSE
    json_object('requestType', 'APPEND',
                'sourcePath', CASE WHEN starts_with(location, '/data') THEN substr(location, 6) ELSE location END,
                'schemaName', split_part(table_name, '.', 1), 'tableName', split_part(table_name, '.', -1),
                'partitionSpec', partition_spec)
  END::VARCHAR AS notice
FROM table_partitions
