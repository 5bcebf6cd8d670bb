-- Audit events as thirteen columns, with empty strings for missing text and false for a missing allowed flag.
SELECT coalesce(timestamp, '') AS timestamp, coalesce(service, '') AS service, coalesce(username, '') AS username,
         coalesce(ipAddress, '') AS ipAddress, coalesce(command, '') AS command, coalesce(resource, '') AS resource,
         coalesce(allowed, false) AS allowed,
         coalesce(serviceValues.database_name, '') AS database_name, coalesce(serviceValues.query_id, '') AS query_id,
         coalesce(serviceValues.object_type, '') AS object_type, coalesce(serviceValues.session_id, '') AS session_id,
         coalesce(serviceValues.privilege, '') AS privilege, coalesce(serviceValues.table_name, '') AS table_name
FROM audit_events
