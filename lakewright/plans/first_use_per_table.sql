-- Per table: newest DML or QUERY time, distinct users of such events, and the newest event's user.
WITH ev AS (
  SELECT upper(regexp_replace(coalesce(resource, ''), '^.*:', '')) AS audit_table, coalesce(username, '') AS username,
         TRY_CAST(timestamp AS TIMESTAMPTZ) AS t
  FROM audit_events WHERE command IN ('DML', 'QUERY')
)
SELECT audit_table, max(t) AS last_use, count(DISTINCT username) AS users,
       arg_min(username, (-epoch_us(t), username)) FILTER (WHERE t IS NOT NULL) AS last_user
FROM ev GROUP BY audit_table
