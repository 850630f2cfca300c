-- Current files of either feed whose body is not exactly one JSON array of objects.
WITH cur AS (
  SELECT * FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT file_id, feed, path FROM cur
WHERE NOT coalesce(
  json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
  AND list_bool_and(list_transform(
        json_type(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda t: t = 'OBJECT')) IS NOT FALSE,
  false)
