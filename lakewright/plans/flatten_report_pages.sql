-- One row per run, part, week and metric position of the valid fetched report pages.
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
)
SELECT * FROM flat
