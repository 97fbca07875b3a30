-- Member payments of every day; amounts stay text.
SELECT COALESCE(uid, 0) AS uid, paymoney, COALESCE(siteid, 0) AS siteid, COALESCE(vip_id, 0) AS vip_id, dt, dn
FROM member_pay_log
