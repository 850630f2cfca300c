-- Per current file: well formed or not, number of records, and records usable by the recommender.
WITH cur AS (
  SELECT * FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, file_id DESC) = 1
), checked AS (
  SELECT file_id, feed, path, body,
         coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
           AND list_bool_and(list_transform(
                 json_type(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda t: t = 'OBJECT')) IS NOT FALSE,
           false) AS well_formed
  FROM cur
), e AS (
  SELECT file_id, unnest(json_extract(body, '$[*]')) AS r FROM checked WHERE well_formed
), complete AS (
  SELECT e.file_id,
         count(*) AS records,
         count(*) FILTER (WHERE
           CASE c.feed
             WHEN 'impressions' THEN
               json_type(r, 'id') = 'VARCHAR'
               AND json_type(r, 'app_id') IN ('BIGINT', 'UBIGINT')
               AND json_type(r, 'country_code') = 'VARCHAR' AND r ->> 'country_code' <> ''
               AND json_type(r, 'advertiser_id') IN ('BIGINT', 'UBIGINT')
             WHEN 'clicks' THEN
               json_type(r, 'impression_id') = 'VARCHAR'
               AND json_type(r, 'revenue') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
               AND NOT isnan(TRY_CAST(r ->> 'revenue' AS DOUBLE))
             ELSE false
           END) AS complete_records
  FROM e JOIN checked c ON c.file_id = e.file_id
  GROUP BY e.file_id
)
SELECT c.file_id, c.feed, c.path, c.well_formed,
       coalesce(m.records, 0) AS records, coalesce(m.complete_records, 0) AS complete_records
FROM checked c LEFT JOIN complete m ON m.file_id = c.file_id
