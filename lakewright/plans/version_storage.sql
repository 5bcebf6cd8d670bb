-- Bytes and files per load-version directory of each table root and partition, and whether it is current.
WITH f AS (
  SELECT array_to_string(string_split(path, '/')[1:5], '/') AS table_root,
         regexp_extract(path, '^(.*/ts=[0-9]+)/[^/]+$', 1) AS version_dir, bytes
  FROM lake_files
),
a AS (SELECT table_root, version_dir, sum(bytes) AS bytes, count(*) AS files FROM f WHERE version_dir <> '' GROUP BY ALL)
SELECT table_root,
  regexp_replace(substr(version_dir, length(table_root) + 2), '/?ts=[0-9]+$', '') AS partition,
  CAST(regexp_extract(version_dir, 'ts=([0-9]+)$', 1) AS BIGINT) AS version_ms, bytes, files,
  version_dir IN (SELECT rtrim(location, '/') FROM table_partitions) AS is_current
FROM a
