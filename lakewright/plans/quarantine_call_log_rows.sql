-- Legacy call-log rows unfit for migration, with the sorted names of the failing columns.
WITH r AS (
  SELECT sessionid, mailboxid, starttime, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt,
    list_sort(list_filter([CASE WHEN (sessionid IS NOT NULL AND (CASE WHEN regexp_matches(trim(sessionid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(sessionid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) OR sessionid IS NULL THEN 'sessionid' END, CASE WHEN (userid IS NOT NULL AND (CASE WHEN regexp_matches(trim(userid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(userid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) OR userid IS NULL THEN 'userid' END, CASE WHEN (mailboxid IS NOT NULL AND (CASE WHEN regexp_matches(trim(mailboxid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(mailboxid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'mailboxid' END, CASE WHEN (instanceid IS NOT NULL AND (CASE WHEN regexp_matches(trim(instanceid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(instanceid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'instanceid' END, CASE WHEN (serverid IS NOT NULL AND (CASE WHEN regexp_matches(trim(serverid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(serverid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'serverid' END, CASE WHEN (lineno IS NOT NULL AND (CASE WHEN regexp_matches(trim(lineno), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(lineno), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'lineno' END, CASE WHEN (calltype IS NOT NULL AND (CASE WHEN regexp_matches(trim(calltype), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(calltype), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) THEN 'calltype' END, CASE WHEN (limitid IS NOT NULL AND (CASE WHEN regexp_matches(trim(limitid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(limitid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'limitid' END, CASE WHEN (meteredtime IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(meteredtime)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(meteredtime)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(meteredtime) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(meteredtime), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(meteredtime) AS DOUBLE)) THEN TRY_CAST(trim(meteredtime) AS DOUBLE) END) IS NULL) THEN 'meteredtime' END, CASE WHEN (callcost IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(callcost)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(callcost)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(callcost) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(callcost), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(callcost) AS DOUBLE)) THEN TRY_CAST(trim(callcost) AS DOUBLE) END) IS NULL) THEN 'callcost' END, CASE WHEN (callrate IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(callrate)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(callrate)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(callrate) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(callrate), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(callrate) AS DOUBLE)) THEN TRY_CAST(trim(callrate) AS DOUBLE) END) IS NULL) THEN 'callrate' END, CASE WHEN (callertype IS NOT NULL AND (CASE WHEN regexp_matches(trim(callertype), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(callertype), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) THEN 'callertype' END, CASE WHEN (extracost IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(extracost)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(extracost)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(extracost) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(extracost), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(extracost) AS DOUBLE)) THEN TRY_CAST(trim(extracost) AS DOUBLE) END) IS NULL) THEN 'extracost' END, CASE WHEN (providerid IS NOT NULL AND (CASE WHEN regexp_matches(trim(providerid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(providerid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'providerid' END, CASE WHEN (id_location IS NOT NULL AND (CASE WHEN regexp_matches(trim(id_location), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(id_location), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'id_location' END, CASE WHEN (messageid IS NOT NULL AND (CASE WHEN regexp_matches(trim(messageid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(messageid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'messageid' END, CASE WHEN (recordingid IS NOT NULL AND (CASE WHEN regexp_matches(trim(recordingid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(recordingid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'recordingid' END, CASE WHEN (actioncode IS NOT NULL AND (CASE WHEN regexp_matches(trim(actioncode), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(actioncode), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) THEN 'actioncode' END, CASE WHEN (callresult IS NOT NULL AND (CASE WHEN regexp_matches(trim(callresult), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(callresult), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'callresult' END, CASE WHEN (answerno IS NOT NULL AND (CASE WHEN regexp_matches(trim(answerno), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(answerno), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'answerno' END, CASE WHEN (rejectreason IS NOT NULL AND (CASE WHEN regexp_matches(trim(rejectreason), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(rejectreason), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) THEN 'rejectreason' END, CASE WHEN (agentid IS NOT NULL AND (CASE WHEN regexp_matches(trim(agentid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(agentid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'agentid' END, CASE WHEN (recipientid IS NOT NULL AND (CASE WHEN regexp_matches(trim(recipientid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(recipientid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'recipientid' END, CASE WHEN (retryno IS NOT NULL AND (CASE WHEN regexp_matches(trim(retryno), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(retryno), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'retryno' END, CASE WHEN (destinationid IS NOT NULL AND (CASE WHEN regexp_matches(trim(destinationid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(destinationid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'destinationid' END, CASE WHEN (hidden IS NOT NULL AND (CASE WHEN regexp_matches(trim(hidden), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(hidden), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) THEN 'hidden' END, CASE WHEN (pricepercall IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(pricepercall)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(pricepercall)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(pricepercall) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(pricepercall), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(pricepercall) AS DOUBLE)) THEN TRY_CAST(trim(pricepercall) AS DOUBLE) END) IS NULL) THEN 'pricepercall' END, CASE WHEN (startrate IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(startrate)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(startrate)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(startrate) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(startrate), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(startrate) AS DOUBLE)) THEN TRY_CAST(trim(startrate) AS DOUBLE) END) IS NULL) THEN 'startrate' END, CASE WHEN (accesscharge IS NOT NULL AND (CASE WHEN regexp_matches(lower(trim(accesscharge)), '^[+-]?(nan|infinity)$') THEN (CASE WHEN lower(trim(accesscharge)) LIKE '%nan' THEN 'NaN'::DOUBLE WHEN trim(accesscharge) LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) WHEN regexp_matches(trim(accesscharge), '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(accesscharge) AS DOUBLE)) THEN TRY_CAST(trim(accesscharge) AS DOUBLE) END) IS NULL) THEN 'accesscharge' END, CASE WHEN (dialingplan IS NOT NULL AND (CASE WHEN regexp_matches(trim(dialingplan), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(dialingplan), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) THEN 'dialingplan' END, CASE WHEN (representedby IS NOT NULL AND (CASE WHEN regexp_matches(trim(representedby), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(representedby), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'representedby' END, CASE WHEN (bizlocationid IS NOT NULL AND (CASE WHEN regexp_matches(trim(bizlocationid), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(bizlocationid), '^([+-]?[0-9]+)', 1) AS BIGINT) END) IS NULL) THEN 'bizlocationid' END], lambda x: x IS NOT NULL)) AS reasons
  FROM call_log_legacy
)
SELECT * FROM r WHERE len(reasons) > 0
