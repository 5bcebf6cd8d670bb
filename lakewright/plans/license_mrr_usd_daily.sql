-- Distinct licenses and MRR in US dollars per day and currency, each license once a day.
SELECT dt, currency, count(*) AS licenses, sum(usd) AS mrr_usd
FROM (
  SELECT DISTINCT dt, licenseid, currency, mrr * CAST(exchange_rate AS DOUBLE) AS usd FROM account_licenses
)
GROUP BY dt, currency
