-- Per day and column, present legacy values that the lenient casts turn into null.
WITH day_rows AS (SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, count(*) AS day_rows FROM call_log_legacy GROUP BY 1),
checks AS (
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'sessionid' AS column_name, sessionid AS v, (sessionid IS NOT NULL AND (CASE WHEN regexp_matches(trim(sessionid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(sessionid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'userid' AS column_name, userid AS v, (userid IS NOT NULL AND (CASE WHEN regexp_matches(trim(userid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(userid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'mailboxid' AS column_name, mailboxid AS v, (mailboxid IS NOT NULL AND (CASE WHEN regexp_matches(trim(mailboxid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(mailboxid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'instanceid' AS column_name, instanceid AS v, (instanceid IS NOT NULL AND (CASE WHEN regexp_matches(trim(instanceid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(instanceid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'serverid' AS column_name, serverid AS v, (serverid IS NOT NULL AND (CASE WHEN regexp_matches(trim(serverid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(serverid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'lineno' AS column_name, lineno AS v, (lineno IS NOT NULL AND (CASE WHEN regexp_matches(trim(lineno), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(lineno), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'calltype' AS column_name, calltype AS v, (calltype IS NOT NULL AND (CASE WHEN regexp_matches(trim(calltype), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(calltype), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'limitid' AS column_name, limitid AS v, (limitid IS NOT NULL AND (CASE WHEN regexp_matches(trim(limitid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(limitid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'meteredtime' AS column_name, meteredtime AS v, (meteredtime IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(meteredtime)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(meteredtime)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(meteredtime) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(meteredtime), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(meteredtime) AS DOUBLE)) THEN TRY_CAST(trim(meteredtime) AS DOUBLE) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'callcost' AS column_name, callcost AS v, (callcost IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(callcost)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(callcost)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(callcost) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(callcost), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(callcost) AS DOUBLE)) THEN TRY_CAST(trim(callcost) AS DOUBLE) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'callrate' AS column_name, callrate AS v, (callrate IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(callrate)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(callrate)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(callrate) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(callrate), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(callrate) AS DOUBLE)) THEN TRY_CAST(trim(callrate) AS DOUBLE) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'callertype' AS column_name, callertype AS v, (callertype IS NOT NULL AND (CASE WHEN regexp_matches(trim(callertype), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(callertype), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'extracost' AS column_name, extracost AS v, (extracost IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(extracost)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(extracost)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(extracost) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(extracost), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(extracost) AS DOUBLE)) THEN TRY_CAST(trim(extracost) AS DOUBLE) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'providerid' AS column_name, providerid AS v, (providerid IS NOT NULL AND (CASE WHEN regexp_matches(trim(providerid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(providerid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'id_location' AS column_name, id_location AS v, (id_location IS NOT NULL AND (CASE WHEN regexp_matches(trim(id_location), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(id_location), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'messageid' AS column_name, messageid AS v, (messageid IS NOT NULL AND (CASE WHEN regexp_matches(trim(messageid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(messageid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'recordingid' AS column_name, recordingid AS v, (recordingid IS NOT NULL AND (CASE WHEN regexp_matches(trim(recordingid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(recordingid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'actioncode' AS column_name, actioncode AS v, (actioncode IS NOT NULL AND (CASE WHEN regexp_matches(trim(actioncode), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(actioncode), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'callresult' AS column_name, callresult AS v, (callresult IS NOT NULL AND (CASE WHEN regexp_matches(trim(callresult), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(callresult), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'answerno' AS column_name, answerno AS v, (answerno IS NOT NULL AND (CASE WHEN regexp_matches(trim(answerno), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(answerno), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'rejectreason' AS column_name, rejectreason AS v, (rejectreason IS NOT NULL AND (CASE WHEN regexp_matches(trim(rejectreason), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(rejectreason), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'agentid' AS column_name, agentid AS v, (agentid IS NOT NULL AND (CASE WHEN regexp_matches(trim(agentid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(agentid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'recipientid' AS column_name, recipientid AS v, (recipientid IS NOT NULL AND (CASE WHEN regexp_matches(trim(recipientid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(recipientid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'retryno' AS column_name, retryno AS v, (retryno IS NOT NULL AND (CASE WHEN regexp_matches(trim(retryno), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(retryno), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'destinationid' AS column_name, destinationid AS v, (destinationid IS NOT NULL AND (CASE WHEN regexp_matches(trim(destinationid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(destinationid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'hidden' AS column_name, hidden AS v, (hidden IS NOT NULL AND (CASE WHEN regexp_matches(trim(hidden), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(hidden), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'pricepercall' AS column_name, pricepercall AS v, (pricepercall IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(pricepercall)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(pricepercall)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(pricepercall) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(pricepercall), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(pricepercall) AS DOUBLE)) THEN TRY_CAST(trim(pricepercall) AS DOUBLE) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'startrate' AS column_name, startrate AS v, (startrate IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(startrate)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(startrate)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(startrate) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(startrate), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(startrate) AS DOUBLE)) THEN TRY_CAST(trim(startrate) AS DOUBLE) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'accesscharge' AS column_name, accesscharge AS v, (accesscharge IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(accesscharge)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(accesscharge)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(accesscharge) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(accesscharge), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(accesscharge) AS DOUBLE)) THEN TRY_CAST(trim(accesscharge) AS DOUBLE) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'dialingplan' AS column_name, dialingplan AS v, (dialingplan IS NOT NULL AND (CASE WHEN regexp_matches(trim(dialingplan), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(dialingplan), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'representedby' AS column_name, representedby AS v, (representedby IS NOT NULL AND (CASE WHEN regexp_matches(trim(representedby), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(representedby), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
  UNION ALL
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, 'bizlocationid' AS column_name, bizlocationid AS v, (bizlocationid IS NOT NULL AND (CASE WHEN regexp_matches(trim(bizlocationid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(bizlocationid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) AS failed FROM call_log_legacy
)
SELECT c.dt, c.column_name, count(*) AS failures, d.day_rows, min(c.v) AS example
FROM checks c JOIN day_rows d ON c.dt IS NOT DISTINCT FROM d.dt
WHERE c.failed
GROUP BY c.dt, c.column_name, d.day_rows
