-- Per export: whether it could be loaded, its lines by outcome and the sum of the loaded amounts.
WITH c AS (SELECT DISTINCT export_id, chunk, body FROM export_chunks),
t AS (
  SELECT export_id, min(chunk) = 0 AND max(chunk) = count(DISTINCT chunk) - 1 AS complete,
         string_split(string_agg(body, '' ORDER BY chunk), chr(10)) AS lines
  FROM c GROUP BY export_id
),
e AS (SELECT *, complete AND lines[1] = 'version,account_code,line_item,month,amount,comment' AS loaded FROM t),
l AS (SELECT export_id, lines, generate_subscripts(lines, 1) AS i FROM e WHERE loaded),
d AS (SELECT export_id, string_split(lines[i], ',') AS p FROM l WHERE i > 1 AND NOT (i = len(lines) AND lines[i] = '')),
s AS (
  SELECT export_id, count(*) AS lines, count(*) FILTER (WHERE len(p) = 6) AS loaded_lines, count(*) FILTER (WHERE len(p) != 6) AS rejected_lines,
         sum(TRY_CAST(trim(p[5]) AS DOUBLE)) FILTER (WHERE len(p) = 6 AND NOT isnan(TRY_CAST(trim(p[5]) AS DOUBLE))) AS amount
  FROM d GROUP BY export_id
)
SELECT export_id, CASE WHEN loaded THEN 'loaded' ELSE 'rejected' END AS status,
       CASE WHEN loaded THEN coalesce(s.lines, 0) END AS lines, CASE WHEN loaded THEN coalesce(loaded_lines, 0) END AS loaded_lines,
       CASE WHEN loaded THEN coalesce(rejected_lines, 0) END AS rejected_lines, amount
FROM e LEFT JOIN s USING (export_id)
