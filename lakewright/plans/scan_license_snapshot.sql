-- The latest snapshot day with only the warehouse spec's columns, in spec order.
SELECT ngbs_account_id, company_name, licenseid, license_added, mrr, exchange_rate
FROM account_licenses WHERE dt = (SELECT max(dt) FROM account_licenses)
