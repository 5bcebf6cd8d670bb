-- Main licenses of the latest day with all licenses below them; the smallest of a ring is its main license.
WITH RECURSIVE day AS (
  SELECT DISTINCT licenseid, parentid, mrr * CAST(exchange_rate AS DOUBLE) AS usd
  FROM account_licenses WHERE dt = (SELECT max(dt) FROM account_licenses)
), links AS (
  SELECT c.licenseid, p.licenseid AS parent FROM day c JOIN day p ON p.licenseid = c.parentid
), walk AS (
  SELECT licenseid, parent AS node, [parent] AS seen FROM links
  UNION ALL
  SELECT w.licenseid, l.parent, list_append(w.seen, l.parent)
  FROM walk w JOIN links l ON l.licenseid = w.node
  WHERE w.node <> w.licenseid AND NOT list_contains(w.seen, l.parent)
), opened AS (
  SELECT * FROM links
  WHERE licenseid NOT IN (SELECT licenseid FROM walk WHERE node = licenseid AND list_min(seen) = licenseid)
), bundle AS (
  SELECT licenseid AS main, licenseid, 0 AS steps FROM day WHERE licenseid NOT IN (SELECT licenseid FROM opened)
  UNION ALL
  SELECT b.main, o.licenseid, b.steps + 1 FROM bundle b JOIN opened o ON o.parent = b.licenseid
)
SELECT main AS licenseid, count(*) AS licenses, max(steps) AS depth, sum(usd) AS mrr_usd
FROM bundle JOIN day USING (licenseid) GROUP BY main
