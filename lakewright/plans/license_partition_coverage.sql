-- Every day from the first to the last snapshot day, present (with rows) or missing.
WITH counts AS (SELECT dt, count(*) AS n FROM account_licenses GROUP BY dt),
cal AS (SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM counts)
SELECT cal.dt, CASE WHEN n > 0 THEN 'present' ELSE 'missing' END AS status, coalesce(n, 0) AS row_count
FROM cal LEFT JOIN counts USING (dt)
