-- With no previous mark: every row of the latest snapshot day, with that day's latest modification time.
SELECT *, (SELECT max(last_modified) FROM account_licenses WHERE dt = (SELECT max(dt) FROM account_licenses)) AS next_mark
FROM account_licenses
WHERE dt = (SELECT max(dt) FROM account_licenses)
