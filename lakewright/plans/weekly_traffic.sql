-- Distinct visitors and page-view hits per Sunday-based week of hit time (UTC).
SELECT CAST(hit_ts AS DATE) - CAST(dayofweek(CAST(hit_ts AS DATE)) AS INTEGER) AS week,
       count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT hit_id) FILTER (WHERE is_page_view) AS page_views
FROM web_hits GROUP BY 1
