-- Events of the ops database in the year before the newest event, without service accounts.
WITH f AS (SELECT coalesce(timestamp, '') AS timestamp, coalesce(service, '') AS service, coalesce(username, '') AS username,
         coalesce(ipAddress, '') AS ipAddress, coalesce(command, '') AS command, coalesce(resource, '') AS resource,
         coalesce(allowed, false) AS allowed,
         coalesce(serviceValues.database_name, '') AS database_name, coalesce(serviceValues.query_id, '') AS query_id,
         coalesce(serviceValues.object_type, '') AS object_type, coalesce(serviceValues.session_id, '') AS session_id,
         coalesce(serviceValues.privilege, '') AS privilege, coalesce(serviceValues.table_name, '') AS table_name, TRY_CAST(timestamp AS TIMESTAMPTZ) AS t FROM audit_events),
bounds AS (SELECT max(t) + INTERVAL 1 MILLISECOND AS as_of FROM f)
SELECT timestamp, service, username, ipAddress, command, resource, allowed, database_name, query_id, object_type, session_id, privilege, table_name
FROM f, bounds
WHERE t IS NOT NULL AND lower(split_part(resource, ':', 2)) = 'ops'
  AND t >= as_of - INTERVAL 1 YEAR AND t < as_of
  AND NOT regexp_matches(username, '^svc_.*$')
