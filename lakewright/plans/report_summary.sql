-- Weekly minimum and maximum of visitors and page views, and their totals over the whole period.
WITH w AS (
  SELECT CAST(hit_ts AS DATE) - CAST(dayofweek(CAST(hit_ts AS DATE)) AS INTEGER) AS week,
         count(DISTINCT visitor_id) AS visitors, count(DISTINCT hit_id) FILTER (WHERE is_page_view) AS page_views
  FROM web_hits GROUP BY 1
)
SELECT 'visitors' AS metric, min(visitors) AS week_min, max(visitors) AS week_max,
       (SELECT count(DISTINCT visitor_id) FROM web_hits) AS total FROM w
UNION ALL
SELECT 'page_views', min(page_views), max(page_views),
       (SELECT count(DISTINCT hit_id) FILTER (WHERE is_page_view) FROM web_hits) FROM w
