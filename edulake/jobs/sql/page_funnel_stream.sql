-- Running views per page with the funnel jump rate of pages 1, 2, 3.
WITH clean AS (
  SELECT COALESCE(uid, '') AS uid, COALESCE(app_id, '') AS app_id, COALESCE(device_id, '') AS device_id,
    COALESCE(ip, '') AS ip, COALESCE(last_page_id, '') AS last_page_id, COALESCE(page_id, '') AS page_id,
    COALESCE(next_page_id, '') AS next_page_id
  FROM page_view_log
  WHERE COALESCE(last_page_id, '') <> '' AND COALESCE(page_id, '') <> '' AND COALESCE(next_page_id, '') <> ''
)
SELECT t.page_id, t.last_page_id, t.next_page_id, t.num,
  CASE WHEN t.page_id = 1 THEN '100%'
       WHEN t.page_id IN (2, 3) THEN
         CASE WHEN p.num IS NULL OR p.num = 0 THEN '0%'
              ELSE format('{:,}', CAST(round_even(t.num::DOUBLE / p.num::DOUBLE * 100, 0) AS BIGINT)) || '%' END
  END AS jump_rate
FROM (SELECT CAST(page_id AS INTEGER) AS page_id, count(*)::BIGINT AS num,
        min({'l': CAST(last_page_id AS INTEGER), 'n': CAST(next_page_id AS INTEGER)}).l AS last_page_id,
        min({'l': CAST(last_page_id AS INTEGER), 'n': CAST(next_page_id AS INTEGER)}).n AS next_page_id
      FROM clean GROUP BY 1) t
LEFT JOIN (SELECT CAST(page_id AS INTEGER) AS page_id, count(*)::BIGINT AS num FROM clean GROUP BY 1) p
  ON p.page_id = t.page_id - 1
