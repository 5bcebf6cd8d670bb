-- Weekly merged rows of the report runs whose pages are all valid and complete.
WITH pages AS (SELECT DISTINCT * FROM report_pages),
valid AS (SELECT * FROM pages WHERE json_valid(body)),
r AS (SELECT run_id, report, part_no, unnest(CAST(json_extract(body, '$.rows') AS JSON[])) AS row FROM valid),
v AS (
  SELECT run_id, report, part_no, CAST(strptime(trim(json_extract_string(row, '$.value')), '%b %-d, %Y') AS DATE) AS week,
         CAST(json_extract(row, '$.data') AS BIGINT[]) AS data
  FROM r
),
flat AS (
  SELECT run_id, report, part_no, week, CAST(i - 1 AS INTEGER) AS position, data[i] AS value
  FROM (SELECT *, generate_subscripts(data, 1) AS i FROM v)
),
parts AS (
  SELECT run_id, part_no, bool_and(json_valid(body)) AS all_valid, count(DISTINCT page_no) AS n, min(page_no) AS lo, max(page_no) AS hi,
         min(CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.totalPages') AS INTEGER) END) AS tp_min,
         max(CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.totalPages') AS INTEGER) END) AS tp_max
  FROM pages GROUP BY run_id, part_no
),
rejected AS (
  SELECT DISTINCT run_id FROM parts
  WHERE NOT all_valid OR tp_max IS NULL OR NOT (lo = 0 AND tp_min = tp_max AND hi = tp_max - 1 AND n = tp_max)
  UNION
  SELECT run_id FROM pages GROUP BY run_id, report
  HAVING count(DISTINCT part_no) < CASE report WHEN 'gtm_deck' THEN 4 WHEN 'web_marketing_tracker' THEN 6 END
),
accepted AS (SELECT * FROM flat WHERE run_id NOT IN (SELECT run_id FROM rejected)),
idx AS (
  SELECT *, CASE WHEN report = 'gtm_deck' AND part_no = 0 THEN 0 WHEN report = 'gtm_deck' AND part_no = 1 THEN 1 WHEN report = 'gtm_deck' AND part_no = 2 THEN 7 WHEN report = 'gtm_deck' AND part_no = 3 THEN 8 WHEN report = 'web_marketing_tracker' AND part_no = 0 THEN 0 WHEN report = 'web_marketing_tracker' AND part_no = 1 THEN 2 WHEN report = 'web_marketing_tracker' AND part_no = 2 THEN 4 WHEN report = 'web_marketing_tracker' AND part_no = 3 THEN 10 WHEN report = 'web_marketing_tracker' AND part_no = 4 THEN 12 WHEN report = 'web_marketing_tracker' AND part_no = 5 THEN 14 END + position AS idx,
         CASE WHEN report = 'gtm_deck' AND part_no = 0 THEN 1 WHEN report = 'gtm_deck' AND part_no = 1 THEN 6 WHEN report = 'gtm_deck' AND part_no = 2 THEN 1 WHEN report = 'gtm_deck' AND part_no = 3 THEN 6 WHEN report = 'web_marketing_tracker' AND part_no = 0 THEN 2 WHEN report = 'web_marketing_tracker' AND part_no = 1 THEN 2 WHEN report = 'web_marketing_tracker' AND part_no = 2 THEN 6 WHEN report = 'web_marketing_tracker' AND part_no = 3 THEN 2 WHEN report = 'web_marketing_tracker' AND part_no = 4 THEN 2 WHEN report = 'web_marketing_tracker' AND part_no = 5 THEN 2 END AS part_size
  FROM accepted WHERE week IS NOT NULL
),
merged AS (
  SELECT run_id, report, week, [max(value) FILTER (WHERE idx = 0), max(value) FILTER (WHERE idx = 1), max(value) FILTER (WHERE idx = 2), max(value) FILTER (WHERE idx = 3), max(value) FILTER (WHERE idx = 4), max(value) FILTER (WHERE idx = 5), max(value) FILTER (WHERE idx = 6), max(value) FILTER (WHERE idx = 7), max(value) FILTER (WHERE idx = 8), max(value) FILTER (WHERE idx = 9), max(value) FILTER (WHERE idx = 10), max(value) FILTER (WHERE idx = 11), max(value) FILTER (WHERE idx = 12), max(value) FILTER (WHERE idx = 13), max(value) FILTER (WHERE idx = 14), max(value) FILTER (WHERE idx = 15)][1:CASE report WHEN 'gtm_deck' THEN 14 WHEN 'web_marketing_tracker' THEN 16 END] AS metrics
  FROM idx WHERE idx IS NOT NULL AND position < part_size GROUP BY run_id, report, week
)
SELECT * FROM merged
