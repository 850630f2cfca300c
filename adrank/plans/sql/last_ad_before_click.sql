-- Every click on a known ad beside the last ad served in its app and country up to then.
WITH ads AS (
  SELECT * FROM ad_log
  WHERE kind = 'impression' AND impression_id IS NOT NULL AND app_id IS NOT NULL
    AND country_code IS NOT NULL AND advertiser_id IS NOT NULL AND country_code <> ''
), own AS (
  SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY line_id) = 1
), clicks AS (
  SELECT c.line_id, c.event_time, own.app_id, own.country_code, own.advertiser_id
  FROM ad_log c JOIN own ON own.impression_id = c.impression_id
  WHERE c.kind = 'click' AND c.revenue IS NOT NULL AND NOT isnan(c.revenue)
), moments AS (
  SELECT app_id, country_code, event_time, min(line_id) AS line_id, arg_min(advertiser_id, line_id) AS advertiser_id
  FROM ads GROUP BY ALL
)
SELECT c.line_id AS click_line_id, c.app_id, c.country_code, c.advertiser_id AS clicked_advertiser_id,
       m.line_id AS last_line_id, m.advertiser_id AS last_advertiser_id
FROM clicks c ASOF LEFT JOIN moments m
  ON m.app_id = c.app_id AND m.country_code = c.country_code AND m.event_time <= c.event_time
