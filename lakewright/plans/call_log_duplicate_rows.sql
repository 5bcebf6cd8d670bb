-- Days of the legacy call log with exact repeated rows.
SELECT dt, sum(n) AS day_rows, count(*) AS distinct_rows, sum(n) - count(*) AS extra_copies
FROM (
  SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS dt, count(*) AS n
  FROM call_log_legacy
  GROUP BY sessionid, userid, mailboxid, instanceid, serverid, lineno, calltype, limitid, meteredtime, callcost,
           callrate, callertype, extracost, providerid, id_location, messageid, recordingid, actioncode, callresult,
           answerno, rejectreason, agentid, recipientid, retryno, destinationid, hidden, pricepercall, startrate,
           accesscharge, dialingplan, representedby, bizlocationid, starttime, phonenumber, originalschemas,
           year, month, day
)
GROUP BY dt
HAVING sum(n) > count(*)
