-- Each table's rows at its highest configuration version, kept only when enabled.
SELECT hive_table_name, config_version, is_partitioned, priority
FROM table_registry r
WHERE config_version = (SELECT max(config_version) FROM table_registry x WHERE x.hive_table_name = r.hive_table_name)
  AND enabled
