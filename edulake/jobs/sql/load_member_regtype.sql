-- Registrations of every day with the source code decoded.
SELECT COALESCE(uid, 0) AS uid, appkey, appregurl, bdp_uuid, createtime, COALESCE(webA, domain) AS domain,
  isranreg, regsource,
  CASE regsource WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' WHEN '4' THEN 'WeChat' ELSE 'other' END AS regsourcename,
  COALESCE(websiteid, 0) AS websiteid, dt, dn
FROM member_regtype_log
