-- Bytes and file counts per table root and partition, and per table root (partition null).
WITH f AS (
  SELECT array_to_string(string_split(path, '/')[1:5], '/') AS table_root,
         CASE WHEN list_contains(string_split(path, '/')[6:-2], '_temporary') THEN '_temporary'
              ELSE array_to_string(string_split(path, '/')[6:-2], '/') END AS partition,
         bytes
  FROM lake_files
)
SELECT table_root, partition, sum(bytes) AS bytes, count(*) AS files FROM f GROUP BY table_root, partition
UNION ALL
SELECT table_root, NULL, sum(bytes), count(*) FROM f GROUP BY table_root
