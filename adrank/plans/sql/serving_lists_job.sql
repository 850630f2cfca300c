-- A list of 5 for every app and country, filled up from the app and then from all apps.
WITH i AS (
  SELECT * FROM impressions
  WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
    AND advertiser_id IS NOT NULL AND country_code <> ''
), c AS (
  SELECT * FROM ad_clicks
  WHERE impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
), p AS (
  SELECT i.app_id, i.country_code, i.advertiser_id, c.revenue FROM i JOIN c ON i.id = c.impression_id
), s AS (SELECT DISTINCT app_id, country_code FROM i),
offers AS (
  SELECT app_id, country_code, advertiser_id, 1 AS source, avg(revenue) AS rate FROM p GROUP BY ALL
  UNION ALL
  SELECT s.app_id, s.country_code, a.advertiser_id, 2, a.rate
  FROM s JOIN (SELECT app_id, advertiser_id, avg(revenue) AS rate FROM p GROUP BY ALL) a ON a.app_id = s.app_id
  UNION ALL
  SELECT s.app_id, s.country_code, a.advertiser_id, 3, a.rate
  FROM s, (SELECT advertiser_id, avg(revenue) AS rate FROM p GROUP BY ALL) a
), firsts AS (
  SELECT * FROM offers
  QUALIFY row_number() OVER (PARTITION BY app_id, country_code, advertiser_id ORDER BY source) = 1
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, country_code ORDER BY source, rate DESC, advertiser_id) AS place FROM firsts
)
SELECT s.app_id, s.country_code,
       coalesce(list(advertiser_id ORDER BY place) FILTER (place <= 5), []) AS recommended_advertiser_ids,
       count(*) FILTER (place <= 5 AND source = 1) AS own_count
FROM s LEFT JOIN placed USING (app_id, country_code)
GROUP BY ALL
