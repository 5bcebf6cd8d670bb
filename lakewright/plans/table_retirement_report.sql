-- Per table: use in the year up to the newest event, and bytes and files under its root.
WITH ev AS (
  SELECT TRY_CAST(timestamp AS TIMESTAMPTZ) AS seen, command, username, string_split(lower(resource), ':') AS names FROM audit_events
),
used AS (
  SELECT names[2] || '.' || names[3] AS table_name, * FROM ev
  WHERE command IN ('DML', 'QUERY') AND len(names) = 3 AND seen >= (SELECT max(seen) FROM ev) - INTERVAL 1 YEAR
),
u AS (SELECT table_name, max(seen) AS last_use, count(*) AS uses, count(DISTINCT username) AS users FROM used GROUP BY 1),
t AS (SELECT DISTINCT lower(table_name) AS table_name FROM table_partitions),
s AS (
  SELECT t.table_name, sum(bytes) AS bytes, count(*) AS files
  FROM t JOIN lake_files f ON starts_with(f.path, '/data/lake/' || replace(t.table_name, '.', '/') || '/') GROUP BY 1
)
SELECT t.table_name, last_use, coalesce(uses, 0) AS uses, coalesce(users, 0) AS users, uses IS NULL AS unused,
       CAST(coalesce(bytes, 0) AS BIGINT) AS bytes, coalesce(files, 0) AS files
FROM t LEFT JOIN u USING (table_name) LEFT JOIN s USING (table_name)
