-- The 14-metric deck: per global segment part, visitors and visitors per channel; nulls for a part without hits.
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
