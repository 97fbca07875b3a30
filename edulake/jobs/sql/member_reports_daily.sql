-- Member counts per dimension value of the day's wide table.
WITH day AS (SELECT (SELECT max(dt) FROM member_log) AS d),
member_typed AS (
  SELECT COALESCE(uid, 0) AS uid, COALESCE(ad_id, 0) AS ad_id, birthday, email,
    CASE WHEN fullname IS NULL OR length(fullname) = 0 THEN NULL ELSE substr(fullname, 1, 1) || 'xx' END AS fullname,
    iconurl, lastlogin, mailaddr, memberlevel, '******' AS password, paymoney,
    CASE WHEN phone IS NULL OR length(phone) < 11 THEN NULL
         ELSE substr(phone, 1, 3) || '*****' || substr(phone, 8, 4) END AS phone,
    qq, register, regupdatetime, unitname, userip, zipcode, dt, dn
  FROM member_log
),
reg_typed AS (
  SELECT COALESCE(uid, 0) AS uid, appkey, appregurl, bdp_uuid, createtime, COALESCE(webA, domain) AS domain,
    isranreg, regsource,
    CASE regsource WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' WHEN '4' THEN 'WeChat'
         ELSE 'other' END AS regsourcename,
    COALESCE(websiteid, 0) AS websiteid, dt, dn
  FROM member_regtype_log
),
pay_typed AS (
  SELECT COALESCE(uid, 0) AS uid, paymoney, COALESCE(siteid, 0) AS siteid, COALESCE(vip_id, 0) AS vip_id, dt, dn
  FROM member_pay_log
),
vip AS (
  SELECT
    CASE WHEN json_extract_string(line, '$.vip_id') IS NULL OR trim(json_extract_string(line, '$.vip_id')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.vip_id') AS BIGINT) END AS vip_id,
    json_extract_string(line, '$.vip_level') AS vip_level,
    json_extract_string(line, '$.start_time') AS start_time,
    json_extract_string(line, '$.end_time') AS end_time,
    json_extract_string(line, '$.last_modify_time') AS last_modify_time,
    json_extract_string(line, '$.max_free') AS max_free,
    json_extract_string(line, '$.min_free') AS min_free,
    json_extract_string(line, '$.next_level') AS next_level,
    json_extract_string(line, '$.operator') AS operator,
    json_extract_string(line, '$.dn') AS dn
  FROM log_lines
  WHERE logname = 'vip_level.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
),
ad AS (
  SELECT
    CASE WHEN json_extract_string(line, '$.adid') IS NULL OR trim(json_extract_string(line, '$.adid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.adid') AS BIGINT) END AS adid,
    json_extract_string(line, '$.adname') AS adname,
    json_extract_string(line, '$.dn') AS dn
  FROM log_lines
  WHERE logname = 'ad.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
),
site AS (
  SELECT
    CASE WHEN json_extract_string(line, '$.siteid') IS NULL OR trim(json_extract_string(line, '$.siteid')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.siteid') AS BIGINT) END AS siteid,
    json_extract_string(line, '$.sitename') AS sitename,
    json_extract_string(line, '$.siteurl') AS siteurl,
    CASE WHEN json_extract_string(line, '$.delete') IS NULL OR trim(json_extract_string(line, '$.delete')) = '' THEN 0 ELSE TRY_CAST(json_extract_string(line, '$.delete') AS BIGINT) END AS delete,
    json_extract_string(line, '$.createtime') AS createtime,
    json_extract_string(line, '$.creator') AS creator,
    json_extract_string(line, '$.dn') AS dn
  FROM log_lines
  WHERE logname = 'website.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' AND NOT regexp_matches(line, ',\s*}\s*$') ELSE false END
),
m1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY lastlogin DESC NULLS LAST,
      ad_id ASC NULLS LAST, birthday ASC NULLS LAST, email ASC NULLS LAST, fullname ASC NULLS LAST, iconurl ASC NULLS LAST, mailaddr ASC NULLS LAST, memberlevel ASC NULLS LAST, password ASC NULLS LAST, paymoney ASC NULLS LAST, phone ASC NULLS LAST, qq ASC NULLS LAST, register ASC NULLS LAST, regupdatetime ASC NULLS LAST, unitname ASC NULLS LAST, userip ASC NULLS LAST, zipcode ASC NULLS LAST, dt ASC NULLS LAST) AS rn
    FROM member_typed WHERE dt = (SELECT d FROM day)) WHERE rn = 1
),
r1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY createtime ASC NULLS LAST, websiteid ASC NULLS LAST,
      appkey ASC NULLS LAST, appregurl ASC NULLS LAST, bdp_uuid ASC NULLS LAST, domain ASC NULLS LAST, isranreg ASC NULLS LAST, regsource ASC NULLS LAST, regsourcename ASC NULLS LAST, dt ASC NULLS LAST) AS rn
    FROM reg_typed) WHERE rn = 1
),
vip1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY vip_id, dn ORDER BY
      vip_level ASC NULLS LAST, start_time ASC NULLS LAST, end_time ASC NULLS LAST, last_modify_time ASC NULLS LAST, max_free ASC NULLS LAST, min_free ASC NULLS LAST, next_level ASC NULLS LAST, operator ASC NULLS LAST) AS rn
    FROM vip) WHERE rn = 1
),
ad1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY adid, dn ORDER BY adname ASC NULLS LAST) AS rn FROM ad) WHERE rn = 1
),
site1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY siteid, dn ORDER BY
      sitename ASC NULLS LAST, siteurl ASC NULLS LAST, "delete" ASC NULLS LAST, createtime ASC NULLS LAST, creator ASC NULLS LAST) AS rn FROM site) WHERE rn = 1
),
payf AS (
  SELECT p.uid, p.dn,
    sum(TRY_CAST(p.paymoney AS DECIMAL(18,4)))::DECIMAL(18,4) AS paymoney,
    min(v.start_time) AS vip_start_time, max(v.vip_level) AS vip_level, max(v.end_time) AS vip_end_time,
    max(v.last_modify_time) AS vip_last_modify_time, max(v.next_level) AS vip_next_level,
    arg_min({'vip_id': v.vip_id, 'max_free': v.max_free, 'min_free': v.min_free, 'operator': v.operator},
            p.dt || '|' || lpad(CAST(p.vip_id AS VARCHAR), 20, '0')) FILTER (WHERE v.vip_id IS NOT NULL) AS mh,
    arg_min({'vip_id': p.vip_id, 'next_level': v.next_level},
            p.dt || '|' || lpad(CAST(p.vip_id AS VARCHAR), 20, '0')) AS ah
  FROM pay_typed p LEFT JOIN vip1 v ON p.vip_id = v.vip_id AND p.dn = v.dn
  GROUP BY p.uid, p.dn
),
wide AS (
  SELECT m1.uid, m1.ad_id, m1.fullname, m1.iconurl, m1.lastlogin, m1.mailaddr, m1.memberlevel, m1.password,
    payf.paymoney AS paymoney,
    m1.phone, m1.qq, m1.register, m1.regupdatetime, m1.unitname, m1.userip, m1.zipcode,
    r1.appkey, r1.appregurl, r1.bdp_uuid, r1.createtime AS reg_createtime, r1.isranreg, r1.regsource, r1.regsourcename,
    ad1.adname,
    site1.siteid AS siteid, site1.sitename, site1.siteurl, site1."delete" AS site_delete,
    site1.createtime AS site_createtime, site1.creator AS site_creator,
    payf.mh.vip_id AS vip_id, payf.vip_level, payf.vip_start_time, payf.vip_end_time,
    payf.vip_last_modify_time, payf.mh.max_free AS vip_max_free, payf.mh.min_free AS vip_min_free,
    payf.vip_next_level AS vip_next_level, payf.mh.operator AS vip_operator,
    (SELECT d FROM day) AS dt, m1.dn
  FROM m1
  LEFT JOIN r1 ON m1.uid = r1.uid AND m1.dn = r1.dn
  LEFT JOIN payf ON m1.uid = payf.uid AND m1.dn = payf.dn
  LEFT JOIN ad1 ON m1.ad_id = ad1.adid AND m1.dn = ad1.dn
  LEFT JOIN site1 ON r1.websiteid = site1.siteid AND m1.dn = site1.dn
)
SELECT 'appregurl' AS dimension, CAST(appregurl AS VARCHAR) AS value, count(*)::BIGINT AS num, dt, dn FROM wide GROUP BY 2, dt, dn
UNION ALL
SELECT 'sitename' AS dimension, CAST(sitename AS VARCHAR) AS value, count(*)::BIGINT AS num, dt, dn FROM wide GROUP BY 2, dt, dn
UNION ALL
SELECT 'regsourcename' AS dimension, CAST(regsourcename AS VARCHAR) AS value, count(*)::BIGINT AS num, dt, dn FROM wide GROUP BY 2, dt, dn
UNION ALL
SELECT 'adname' AS dimension, CAST(adname AS VARCHAR) AS value, count(*)::BIGINT AS num, dt, dn FROM wide GROUP BY 2, dt, dn
UNION ALL
SELECT 'memberlevel' AS dimension, CAST(memberlevel AS VARCHAR) AS value, count(*)::BIGINT AS num, dt, dn FROM wide GROUP BY 2, dt, dn
UNION ALL
SELECT 'vip_level' AS dimension, CAST(vip_level AS VARCHAR) AS value, count(*)::BIGINT AS num, dt, dn FROM wide GROUP BY 2, dt, dn
