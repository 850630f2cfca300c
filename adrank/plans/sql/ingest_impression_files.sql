-- Impression records of the current, well-formed impression files (one JSON array of objects each).
WITH cur AS (
  SELECT * FROM feed_files WHERE feed = 'impressions'
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, file_id DESC) = 1
), ok AS (
  SELECT file_id, body FROM cur
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
    AND list_bool_and(list_transform(
          json_type(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda t: t = 'OBJECT')) IS NOT FALSE
), e AS (
  SELECT file_id, unnest(json_extract(body, '$[*]')) AS r FROM ok
)
SELECT file_id,
       CASE WHEN json_type(r, 'id') = 'VARCHAR' THEN r ->> 'id' END AS id,
       CASE WHEN json_type(r, 'app_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(r ->> 'app_id' AS BIGINT) END AS app_id,
       CASE WHEN json_type(r, 'country_code') = 'VARCHAR' THEN r ->> 'country_code' END AS country_code,
       CASE WHEN json_type(r, 'advertiser_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(r ->> 'advertiser_id' AS BIGINT) END AS advertiser_id
FROM e
