-- Every (clean impression, clean click) pair with id = impression_id.
WITH i AS (
  SELECT * FROM impressions
  WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
    AND advertiser_id IS NOT NULL AND country_code <> ''
), c AS (
  SELECT * FROM ad_clicks
  WHERE impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
)
SELECT i.id, i.app_id, i.country_code, i.advertiser_id, i.event_time AS impression_time,
       c.impression_id, c.revenue, c.event_time AS click_time
FROM i JOIN c ON i.id = c.impression_id
