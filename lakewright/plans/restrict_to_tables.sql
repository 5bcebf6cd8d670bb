-- Events of the tables the registry names, with the upper-cased table name first.
WITH names AS (
  SELECT DISTINCT upper(trim(split_part(hive_table_name, '.', -1))) AS audit_table FROM table_registry
  WHERE trim(split_part(hive_table_name, '.', -1)) <> ''
),
f AS (SELECT upper(regexp_replace(coalesce(resource, ''), '^.*:', '')) AS audit_table, coalesce(timestamp, '') AS timestamp, coalesce(service, '') AS service, coalesce(username, '') AS username,
         coalesce(ipAddress, '') AS ipAddress, coalesce(command, '') AS command, coalesce(resource, '') AS resource,
         coalesce(allowed, false) AS allowed,
         coalesce(serviceValues.database_name, '') AS database_name, coalesce(serviceValues.query_id, '') AS query_id,
         coalesce(serviceValues.object_type, '') AS object_type, coalesce(serviceValues.session_id, '') AS session_id,
         coalesce(serviceValues.privilege, '') AS privilege, coalesce(serviceValues.table_name, '') AS table_name FROM audit_events)
SELECT audit_table, timestamp, service, username, ipAddress, command, resource, allowed, database_name, query_id, object_type, session_id, privilege, table_name FROM f WHERE audit_table IN (SELECT audit_table FROM names)
