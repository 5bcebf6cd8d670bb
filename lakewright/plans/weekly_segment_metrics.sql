-- Distinct visitors per visitor type and channel, per Sunday week.
SELECT CAST(hit_ts AS DATE) - CAST(dayofweek(CAST(hit_ts AS DATE)) AS INTEGER) AS week,
  count(DISTINCT visitor_id) FILTER (WHERE visitor_type = 'prospect') AS visitors_prospect,
  count(DISTINCT visitor_id) FILTER (WHERE visitor_type = 'customer') AS visitors_customer,
  count(DISTINCT visitor_id) FILTER (WHERE channel = 'paid_search') AS visitors_paid_search,
  count(DISTINCT visitor_id) FILTER (WHERE channel = 'organic_search') AS visitors_organic_search,
  count(DISTINCT visitor_id) FILTER (WHERE channel = 'direct') AS visitors_direct,
  count(DISTINCT visitor_id) FILTER (WHERE channel = 'social') AS visitors_social,
  count(DISTINCT visitor_id) FILTER (WHERE channel = 'email') AS visitors_email,
  count(DISTINCT visitor_id) FILTER (WHERE channel = 'referral') AS visitors_referral
FROM web_hits GROUP BY 1
