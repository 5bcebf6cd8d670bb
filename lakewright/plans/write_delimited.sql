-- Every event as one CSV line (RFC 4180 quoting), keyed by its upper-cased table.
WITH f AS (SELECT upper(regexp_replace(coalesce(resource, ''), '^.*:', '')) AS audit_table, coalesce(timestamp, '') AS timestamp, coalesce(service, '') AS service, coalesce(username, '') AS username,
         coalesce(ipAddress, '') AS ipAddress, coalesce(command, '') AS command, coalesce(resource, '') AS resource,
         coalesce(allowed, false) AS allowed,
         coalesce(serviceValues.database_name, '') AS database_name, coalesce(serviceValues.query_id, '') AS query_id,
         coalesce(serviceValues.object_type, '') AS object_type, coalesce(serviceValues.session_id, '') AS session_id,
         coalesce(serviceValues.privilege, '') AS privilege, coalesce(serviceValues.table_name, '') AS table_name FROM audit_events)
SELECT audit_table, array_to_string(list_transform(
    [timestamp, service, username, ipAddress, command, resource, CAST(allowed AS VARCHAR), database_name, query_id,
     object_type, session_id, privilege, table_name],
    lambda v: CASE WHEN contains(v, ',') OR contains(v, '"') OR contains(v, chr(13)) OR contains(v, chr(10))
                   THEN '"' || replace(v, '"', '""') || '"' ELSE v END), ',') AS line
FROM f
