-- Ops events of registry tables in the year before the newest event, without service accounts, kept per
-- table up to the first page of 100 (newest first) that holds a DML or QUERY event.
WITH names AS (
  SELECT DISTINCT upper(trim(split_part(hive_table_name, '.', -1))) AS audit_table FROM table_registry
  WHERE trim(split_part(hive_table_name, '.', -1)) <> ''
),
f AS (
  SELECT upper(regexp_replace(coalesce(resource, ''), '^.*:', '')) AS audit_table, coalesce(timestamp, '') AS timestamp, coalesce(service, '') AS service, coalesce(username, '') AS username,
         coalesce(ipAddress, '') AS ipAddress, coalesce(command, '') AS command, coalesce(resource, '') AS resource,
         coalesce(allowed, false) AS allowed,
         coalesce(serviceValues.database_name, '') AS database_name, coalesce(serviceValues.query_id, '') AS query_id,
         coalesce(serviceValues.object_type, '') AS object_type, coalesce(serviceValues.session_id, '') AS session_id,
         coalesce(serviceValues.privilege, '') AS privilege, coalesce(serviceValues.table_name, '') AS table_name,
         TRY_CAST(timestamp AS TIMESTAMPTZ) AS t
  FROM audit_events
),
bounds AS (SELECT max(t) + INTERVAL 1 MILLISECOND AS as_of FROM f),
k AS (
  SELECT f.* FROM f, bounds
  WHERE t IS NOT NULL AND lower(split_part(resource, ':', 2)) = 'ops'
    AND t >= as_of - INTERVAL 1 YEAR AND t < as_of AND NOT regexp_matches(username, '^svc_.*$')
    AND audit_table IN (SELECT audit_table FROM names)
),
p AS (
  SELECT *, (row_number() OVER (PARTITION BY audit_table ORDER BY t DESC NULLS LAST, timestamp, service, username, ipAddress, command, resource, allowed, database_name, query_id, object_type, session_id, privilege, table_name) - 1) // 100 AS page
  FROM k
),
u AS (SELECT audit_table, min(page) AS first_use FROM p WHERE command IN ('DML', 'QUERY') GROUP BY audit_table)
SELECT p.audit_table, timestamp, service, username, ipAddress, command, resource, allowed, database_name, query_id, object_type, session_id, privilege, table_name
FROM p LEFT JOIN u USING (audit_table)
WHERE first_use IS NULL OR page <= first_use
