-- Click records of the current, well-formed click files.
WITH cur AS (
  SELECT * FROM feed_files WHERE feed = 'clicks'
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
       CASE WHEN json_type(r, 'impression_id') = 'VARCHAR' THEN r ->> 'impression_id' END AS impression_id,
       CASE WHEN json_type(r, 'revenue') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(r ->> 'revenue' AS DOUBLE) END AS revenue
FROM e
