-- The 16-metric tracker: traffic, prospect and customer, channels, and three regional or product segments.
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
