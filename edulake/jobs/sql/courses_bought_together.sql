WITH lines AS (
  SELECT DISTINCT c.orderid, c.dt, c.dn, c.courseid
  FROM course_cart_log c SEMI JOIN course_pay_log p ON c.orderid = p.orderid AND c.dt = p.dt AND c.dn = p.dn
),
single AS (SELECT dn, courseid, count(*) AS n FROM lines GROUP BY ALL),
total AS (SELECT dn, count(DISTINCT (orderid, dt)) AS n FROM lines GROUP BY dn),
pairs AS (
  SELECT a.dn, a.courseid AS course_a, b.courseid AS course_b, count(*) AS baskets
  FROM lines a JOIN lines b ON a.orderid = b.orderid AND a.dt = b.dt AND a.dn = b.dn AND a.courseid < b.courseid
  GROUP BY ALL
)
SELECT course_a, course_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
  CAST(baskets * t.n AS DOUBLE) / (a.n * b.n) AS lift, p.dn
FROM pairs p
JOIN single a ON a.dn = p.dn AND a.courseid = course_a
JOIN single b ON b.dn = p.dn AND b.courseid = course_b
JOIN total t ON t.dn = p.dn
