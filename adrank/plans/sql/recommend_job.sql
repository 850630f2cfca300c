-- The feed job's result: top 5 per app and country from the records of current, well-formed files.
WITH cur AS (
  SELECT * FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, file_id DESC) = 1
), ok AS (
  SELECT file_id, feed, body FROM cur
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
    AND list_bool_and(list_transform(
          json_type(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda t: t = 'OBJECT')) IS NOT FALSE
), e AS (
  SELECT feed, unnest(json_extract(body, '$[*]')) AS r FROM ok
), imp AS (
  SELECT CASE WHEN json_type(r, 'id') = 'VARCHAR' THEN r ->> 'id' END AS id,
         CASE WHEN json_type(r, 'app_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(r ->> 'app_id' AS BIGINT) END AS app_id,
         CASE WHEN json_type(r, 'country_code') = 'VARCHAR' THEN r ->> 'country_code' END AS country_code,
         CASE WHEN json_type(r, 'advertiser_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(r ->> 'advertiser_id' AS BIGINT) END AS advertiser_id
  FROM e WHERE feed = 'impressions'
), clk AS (
  SELECT CASE WHEN json_type(r, 'impression_id') = 'VARCHAR' THEN r ->> 'impression_id' END AS impression_id,
         CASE WHEN json_type(r, 'revenue') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(r ->> 'revenue' AS DOUBLE) END AS revenue
  FROM e WHERE feed = 'clicks'
), i AS (
  SELECT * FROM imp
  WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
    AND advertiser_id IS NOT NULL AND country_code <> ''
), c AS (
  SELECT * FROM clk
  WHERE impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
), r AS (
  SELECT i.app_id, i.country_code, i.advertiser_id, sum(c.revenue) / count(*) AS rate
  FROM i JOIN c ON i.id = c.impression_id
  GROUP BY i.app_id, i.country_code, i.advertiser_id
), k AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, country_code
                               ORDER BY rate DESC, advertiser_id) AS rank
  FROM r
)
SELECT app_id, country_code, list(advertiser_id ORDER BY rank) AS recommended_advertiser_ids
FROM k WHERE rank <= 5
GROUP BY app_id, country_code
