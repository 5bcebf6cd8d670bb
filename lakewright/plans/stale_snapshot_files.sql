-- For latest-only tables: files under the table root outside the current location and outside version
-- directories, or a refusal when the current location has no file.
WITH latest AS (
  SELECT DISTINCT table_name, rtrim(location, '/') AS current, regexp_replace(rtrim(location, '/'), '/ts=[^/]*$', '') AS root
  FROM table_partitions WHERE partition_spec IS NULL
),
has_current AS (
  SELECT DISTINCT l.table_name FROM latest l JOIN lake_files f ON starts_with(f.path, l.current || '/')
)
SELECT l.table_name, f.path, f.bytes, 'stale' AS status
FROM latest l JOIN lake_files f ON starts_with(f.path, l.root || '/')
WHERE l.table_name IN (SELECT table_name FROM has_current)
  AND NOT starts_with(f.path, l.current || '/')
  AND NOT (regexp_matches(split_part(substr(f.path, length(l.root) + 2), '/', 1), '^ts=[0-9]+$')
           AND contains(substr(f.path, length(l.root) + 2), '/'))
UNION ALL
SELECT table_name, NULL, NULL, 'refused' FROM latest WHERE table_name NOT IN (SELECT table_name FROM has_current)
