-- How monthly recurring revenue moved from each snapshot to the next, in US dollars.
WITH days AS (
  SELECT dt, row_number() OVER (ORDER BY dt) AS n FROM (SELECT DISTINCT dt FROM account_licenses)
), known AS (
  SELECT DISTINCT licenseid, n, CASE WHEN NOT isnan(mrr) THEN mrr * CAST(exchange_rate AS DOUBLE) END AS usd
  FROM account_licenses JOIN days USING (dt)
), filled AS (
  SELECT licenseid, n, coalesce(last_value(usd IGNORE NULLS) OVER (PARTITION BY licenseid ORDER BY n), 0) AS usd FROM known
), moves AS (
  SELECT coalesce(b.n, a.n + 1) AS n, a.usd AS old, b.usd AS now
  FROM filled a FULL JOIN filled b ON a.licenseid = b.licenseid AND b.n = a.n + 1
)
SELECT dt, coalesce(sum(old), 0) AS opening,
       coalesce(sum(now) FILTER (old IS NULL), 0) AS new,
       coalesce(sum(now - old) FILTER (now > old), 0) AS expanded,
       coalesce(sum(old - now) FILTER (now < old), 0) AS reduced,
       coalesce(sum(old) FILTER (now IS NULL), 0) AS lost,
       coalesce(sum(now), 0) AS closing
FROM moves JOIN days USING (n) GROUP BY dt
