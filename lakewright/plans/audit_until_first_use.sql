-- Per table, newest first in pages of 100: pages up to and including the first with a DML or QUERY event.
WITH f AS (
  SELECT upper(regexp_replace(coalesce(resource, ''), '^.*:', '')) AS audit_table, coalesce(timestamp, '') AS timestamp, coalesce(service, '') AS service, coalesce(username, '') AS username,
         coalesce(ipAddress, '') AS ipAddress, coalesce(command, '') AS command, coalesce(resource, '') AS resource,
         coalesce(allowed, false) AS allowed,
         coalesce(serviceValues.database_name, '') AS database_name, coalesce(serviceValues.query_id, '') AS query_id,
         coalesce(serviceValues.object_type, '') AS object_type, coalesce(serviceValues.session_id, '') AS session_id,
         coalesce(serviceValues.privilege, '') AS privilege, coalesce(serviceValues.table_name, '') AS table_name,
         TRY_CAST(timestamp AS TIMESTAMPTZ) AS t
  FROM audit_events
),
p AS (
  SELECT *, CAST((row_number() OVER (PARTITION BY audit_table ORDER BY t DESC NULLS LAST, timestamp, service, username, ipAddress, command, resource, allowed, database_name, query_id, object_type, session_id, privilege, table_name) - 1) // 100 AS INTEGER) AS page
  FROM f
),
u AS (SELECT audit_table, min(page) AS first_use FROM p WHERE command IN ('DML', 'QUERY') GROUP BY audit_table)
SELECT p.audit_table, page, timestamp, service, username, ipAddress, command, resource, allowed, database_name, query_id, object_type, session_id, privilege, table_name
FROM p LEFT JOIN u USING (audit_table)
WHERE first_use IS NULL OR page <= first_use
