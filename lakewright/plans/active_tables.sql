-- The tables a run processes: the latest enabled tables of the registry.
SELECT 'table' AS source, hive_table_name, is_partitioned
FROM table_registry r
WHERE config_version = (SELECT max(config_version) FROM table_registry x WHERE x.hive_table_name = r.hive_table_name)
  AND enabled
