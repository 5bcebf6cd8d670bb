-- CSV records of complete exports, rebuilt from their chunks joined in order.
WITH c AS (SELECT DISTINCT export_id, chunk, body FROM export_chunks),
ok AS (SELECT export_id FROM c GROUP BY export_id HAVING min(chunk) = 0 AND max(chunk) = count(DISTINCT chunk) - 1),
t AS (SELECT export_id, string_split(string_agg(body, '' ORDER BY chunk), chr(10)) AS lines FROM c WHERE export_id IN (SELECT export_id FROM ok) GROUP BY export_id),
l AS (SELECT export_id, lines, generate_subscripts(lines, 1) AS i FROM t),
d AS (
  SELECT export_id, CAST(i - 1 AS BIGINT) AS line_no, string_split(lines[i], ',') AS p
  FROM l WHERE i > 1 AND NOT (i = len(lines) AND lines[i] = '')
)
SELECT export_id, line_no, p[1] AS version, p[2] AS account_code, p[3] AS line_item, p[4] AS month,
       TRY_CAST(trim(p[5]) AS DOUBLE) AS amount,
       CASE WHEN len(p) >= 6 THEN array_to_string(p[6:], ',') END AS comment
FROM d
