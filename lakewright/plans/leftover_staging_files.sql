-- Staging leftovers, marker files and checksum files in the lake listing.
SELECT path,
  CASE WHEN list_contains(string_split(path, '/'), '_temporary') THEN 'staging'
       WHEN starts_with(split_part(path, '/', -1), '_') THEN 'marker'
       ELSE 'checksum' END AS kind,
  bytes, modified
FROM lake_files
WHERE list_contains(string_split(path, '/'), '_temporary')
   OR starts_with(split_part(path, '/', -1), '_') OR starts_with(split_part(path, '/', -1), '.')
