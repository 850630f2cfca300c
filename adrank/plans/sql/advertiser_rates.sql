-- Matched click pairs, their revenue and revenue per pair per app, country and advertiser.
WITH i AS (
  SELECT * FROM impressions
  WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
    AND advertiser_id IS NOT NULL AND country_code <> ''
), c AS (
  SELECT * FROM ad_clicks
  WHERE impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
)
SELECT i.app_id, i.country_code, i.advertiser_id,
       count(*) AS impression_count,
       sum(c.revenue) AS total_revenue,
       sum(c.revenue) / count(*) AS rate
FROM i JOIN c ON i.id = c.impression_id
GROUP BY i.app_id, i.country_code, i.advertiser_id
