-- Visits: a visitor's hits in order, split at every pause of more than 30 minutes.
WITH once AS (
  SELECT DISTINCT visitor_id, hit_ts, hit_id, coalesce(is_page_view, false) AS viewed, split_part(page_url, '?', 1) AS page, channel
  FROM web_hits
), paused AS (
  SELECT *, coalesce(hit_ts - lag(hit_ts) OVER w > INTERVAL 30 MINUTE, true) AS begins
  FROM once WINDOW w AS (PARTITION BY visitor_id ORDER BY hit_ts, hit_id)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY visitor_id ORDER BY hit_ts, hit_id) AS visit FROM paused
)
SELECT visitor_id, min(hit_ts) AS visit_start, max(hit_ts) AS visit_end, count(*) AS hits,
       count(*) FILTER (viewed) AS page_views,
       first(page ORDER BY hit_ts, hit_id) FILTER (viewed) AS entry_page,
       last(page ORDER BY hit_ts, hit_id) FILTER (viewed) AS exit_page,
       first(channel ORDER BY hit_ts, hit_id) FILTER (channel IS NOT NULL) AS channel
FROM numbered GROUP BY visitor_id, visit
