-- Impression records of current files that are one JSON array of objects or JSON lines.
WITH cur AS (
  SELECT * FROM feed_files WHERE feed = 'impressions'
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, file_id DESC) = 1
), arrays AS (
  SELECT file_id, body FROM cur
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
    AND list_bool_and(list_transform(
          json_type(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda t: t = 'OBJECT')) IS NOT FALSE
), line_files AS (
  SELECT file_id, list_filter(string_split_regex(body, '\r?\n'), lambda l: NOT regexp_full_match(l, '\s*')) AS lines
  FROM cur WHERE file_id NOT IN (SELECT file_id FROM arrays) AND body IS NOT NULL
), lines_ok AS (
  SELECT file_id, lines FROM line_files
  WHERE len(lines) > 0
    AND list_bool_and(list_transform(lines, lambda l: coalesce(json_valid(l) AND
          json_type(CASE WHEN json_valid(l) THEN l END) = 'OBJECT', false)))
), e AS (
  SELECT file_id, unnest(json_extract(body, '$[*]')) AS r FROM arrays
  UNION ALL
  SELECT file_id, CAST(unnest(lines) AS JSON) AS r FROM lines_ok
)
SELECT file_id,
       CASE WHEN json_type(r, 'id') = 'VARCHAR' THEN r ->> 'id' END AS id,
       CASE WHEN json_type(r, 'app_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(r ->> 'app_id' AS BIGINT) END AS app_id,
       CASE WHEN json_type(r, 'country_code') = 'VARCHAR' THEN r ->> 'country_code' END AS country_code,
       CASE WHEN json_type(r, 'advertiser_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(r ->> 'advertiser_id' AS BIGINT) END AS advertiser_id
FROM e
