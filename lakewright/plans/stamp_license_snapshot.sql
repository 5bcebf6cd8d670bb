-- The latest snapshot day's spec columns stamped with the day as a timestamp and its yyyymmdd key.
SELECT ngbs_account_id, company_name, licenseid, license_added, mrr, exchange_rate,
       CAST(dt AS TIMESTAMP) AS snapshot_dt,
       CAST(year(dt) * 10000 + month(dt) * 100 + day(dt) AS INTEGER) AS dt_key
FROM account_licenses WHERE dt = (SELECT max(dt) FROM account_licenses)
