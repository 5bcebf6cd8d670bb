-- Each reported weekly figure beside the one computed from the hits, matched by position.
WITH loaded AS (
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
),
deck AS (
WITH h AS (
  SELECT *, CAST(hit_ts AS DATE) - CAST(dayofweek(CAST(hit_ts AS DATE)) AS INTEGER) AS week,
         coalesce(list_contains(segments, 'seg_global_net'), false) AS in_a,
         coalesce(list_contains(segments, 'seg_meetings'), false) AS in_b
  FROM web_hits
),
w AS (
  SELECT week,
    count(DISTINCT visitor_id) FILTER (WHERE in_a) AS a_visitors,
    count(DISTINCT visitor_id) FILTER (WHERE in_a AND channel = 'paid_search') AS a_paid_search,
    count(DISTINCT visitor_id) FILTER (WHERE in_a AND channel = 'organic_search') AS a_organic_search,
    count(DISTINCT visitor_id) FILTER (WHERE in_a AND channel = 'direct') AS a_direct,
    count(DISTINCT visitor_id) FILTER (WHERE in_a AND channel = 'social') AS a_social,
    count(DISTINCT visitor_id) FILTER (WHERE in_a AND channel = 'email') AS a_email,
    count(DISTINCT visitor_id) FILTER (WHERE in_a AND channel = 'referral') AS a_referral,
    count(DISTINCT visitor_id) FILTER (WHERE in_b) AS b_visitors,
    count(DISTINCT visitor_id) FILTER (WHERE in_b AND channel = 'paid_search') AS b_paid_search,
    count(DISTINCT visitor_id) FILTER (WHERE in_b AND channel = 'organic_search') AS b_organic_search,
    count(DISTINCT visitor_id) FILTER (WHERE in_b AND channel = 'direct') AS b_direct,
    count(DISTINCT visitor_id) FILTER (WHERE in_b AND channel = 'social') AS b_social,
    count(DISTINCT visitor_id) FILTER (WHERE in_b AND channel = 'email') AS b_email,
    count(DISTINCT visitor_id) FILTER (WHERE in_b AND channel = 'referral') AS b_referral
  FROM h GROUP BY week
)
SELECT week,
  CASE WHEN a_visitors > 0 THEN a_visitors END AS a_visitors,
  CASE WHEN a_visitors > 0 THEN a_paid_search END AS a_paid_search,
  CASE WHEN a_visitors > 0 THEN a_organic_search END AS a_organic_search,
  CASE WHEN a_visitors > 0 THEN a_direct END AS a_direct,
  CASE WHEN a_visitors > 0 THEN a_social END AS a_social,
  CASE WHEN a_visitors > 0 THEN a_email END AS a_email,
  CASE WHEN a_visitors > 0 THEN a_referral END AS a_referral,
  CASE WHEN b_visitors > 0 THEN b_visitors END AS b_visitors,
  CASE WHEN b_visitors > 0 THEN b_paid_search END AS b_paid_search,
  CASE WHEN b_visitors > 0 THEN b_organic_search END AS b_organic_search,
  CASE WHEN b_visitors > 0 THEN b_direct END AS b_direct,
  CASE WHEN b_visitors > 0 THEN b_social END AS b_social,
  CASE WHEN b_visitors > 0 THEN b_email END AS b_email,
  CASE WHEN b_visitors > 0 THEN b_referral END AS b_referral
FROM w WHERE a_visitors > 0 OR b_visitors > 0
),
tracker AS (
WITH h AS (
  SELECT *, CAST(hit_ts AS DATE) - CAST(dayofweek(CAST(hit_ts AS DATE)) AS INTEGER) AS week,
         coalesce(list_contains(segments, 'seg_uk'), false) AS uk,
         coalesce(list_contains(segments, 'seg_emea'), false) AS emea,
         coalesce(list_contains(segments, 'seg_video'), false) AS video
  FROM web_hits
)
SELECT week,
  count(DISTINCT visitor_id) AS visitors,
  count(DISTINCT hit_id) FILTER (WHERE is_page_view) AS page_views,
  count(DISTINCT visitor_id) FILTER (WHERE visitor_type = 'prospect') AS prospect,
  count(DISTINCT visitor_id) FILTER (WHERE visitor_type = 'customer') AS customer,
  count(DISTINCT visitor_id) FILTER (WHERE channel = 'paid_search') AS paid_search,
  count(DISTINCT visitor_id) FILTER (WHERE channel = 'organic_search') AS organic_search,
  count(DISTINCT visitor_id) FILTER (WHERE channel = 'direct') AS direct,
  count(DISTINCT visitor_id) FILTER (WHERE channel = 'social') AS social,
  count(DISTINCT visitor_id) FILTER (WHERE channel = 'email') AS email,
  count(DISTINCT visitor_id) FILTER (WHERE channel = 'referral') AS referral,
  count(DISTINCT visitor_id) FILTER (WHERE uk) AS uk_visitors,
  count(DISTINCT hit_id) FILTER (WHERE uk AND is_page_view) AS uk_page_views,
  count(DISTINCT visitor_id) FILTER (WHERE emea) AS emea_visitors,
  count(DISTINCT hit_id) FILTER (WHERE emea AND is_page_view) AS emea_page_views,
  count(DISTINCT visitor_id) FILTER (WHERE video) AS video_visitors,
  count(DISTINCT hit_id) FILTER (WHERE video AND is_page_view) AS video_page_views
FROM h GROUP BY week
),
computed AS (
  SELECT 'gtm_deck' AS report, week, [a_visitors, a_paid_search, a_organic_search, a_direct, a_social, a_email, a_referral, b_visitors, b_paid_search, b_organic_search, b_direct, b_social, b_email, b_referral] AS figures FROM deck
  UNION ALL
  SELECT 'web_marketing_tracker', week, [visitors, page_views, prospect, customer, paid_search, organic_search, direct, social, email, referral, uk_visitors, uk_page_views, emea_visitors, emea_page_views, video_visitors, video_page_views] FROM tracker
),
columns AS (
  SELECT 'gtm_deck' AS report,
         ['a_visitors', 'a_paid_search', 'a_organic_search', 'a_direct', 'a_social', 'a_email', 'a_referral', 'b_visitors', 'b_paid_search', 'b_organic_search', 'b_direct', 'b_social', 'b_email', 'b_referral'] AS names
  UNION ALL SELECT 'web_marketing_tracker',
         ['visitors', 'page_views', 'prospect', 'customer', 'paid_search', 'organic_search', 'direct', 'social', 'email', 'referral', 'uk_visitors', 'uk_page_views', 'emea_visitors', 'emea_page_views', 'video_visitors', 'video_page_views']
),
reported AS (SELECT run_id, report, week, unnest(metrics) AS reported, generate_subscripts(metrics, 1) AS position FROM loaded)
SELECT r.run_id, r.report, r.week, n.names[r.position] AS metric, r.reported, c.figures[r.position] AS computed,
       r.reported - c.figures[r.position] AS difference
FROM reported r JOIN columns n ON n.report = r.report LEFT JOIN computed c ON c.report = r.report AND c.week = r.week
