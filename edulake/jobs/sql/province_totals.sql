-- Page views per province.
WITH clean AS (
  SELECT COALESCE(uid, '') AS uid, COALESCE(app_id, '') AS app_id, COALESCE(device_id, '') AS device_id,
    COALESCE(ip, '') AS ip, COALESCE(last_page_id, '') AS last_page_id, COALESCE(page_id, '') AS page_id,
    COALESCE(next_page_id, '') AS next_page_id
  FROM page_view_log
  WHERE COALESCE(last_page_id, '') <> '' AND COALESCE(page_id, '') <> '' AND COALESCE(next_page_id, '') <> ''
),
addr AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
      AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
      AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
    THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
       + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS n
  FROM clean
),
located AS (
  SELECT a.uid, a.ip, a.page_id, COALESCE(split_part(r.region, '|', 3), 'unknown') AS province
  FROM addr a LEFT JOIN ip_ranges r ON a.n BETWEEN r.ip_start AND r.ip_end
)
SELECT province, count(*)::BIGINT AS num FROM located GROUP BY province
