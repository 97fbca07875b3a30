-- Views per page over all clean views (the merge of two halves).
WITH clean AS (
  SELECT COALESCE(uid, '') AS uid, COALESCE(app_id, '') AS app_id, COALESCE(device_id, '') AS device_id,
    COALESCE(ip, '') AS ip, COALESCE(last_page_id, '') AS last_page_id, COALESCE(page_id, '') AS page_id,
    COALESCE(next_page_id, '') AS next_page_id
  FROM page_view_log
  WHERE COALESCE(last_page_id, '') <> '' AND COALESCE(page_id, '') <> '' AND COALESCE(next_page_id, '') <> ''
)
SELECT CAST(page_id AS INTEGER) AS page_id, count(*)::BIGINT AS num FROM clean GROUP BY 1
