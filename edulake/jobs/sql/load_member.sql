-- Members of every day with name, password and phone masked.
SELECT COALESCE(uid, 0) AS uid, COALESCE(ad_id, 0) AS ad_id, birthday, email,
  CASE WHEN fullname IS NULL OR length(fullname) = 0 THEN NULL ELSE substr(fullname, 1, 1) || 'xx' END AS fullname,
  iconurl, lastlogin, mailaddr, memberlevel, '******' AS password, paymoney,
  CASE WHEN phone IS NULL OR length(phone) < 11 THEN NULL ELSE substr(phone, 1, 3) || '*****' || substr(phone, 8, 4) END AS phone,
  qq, register, regupdatetime, unitname, userip, zipcode, dt, dn
FROM member_log
