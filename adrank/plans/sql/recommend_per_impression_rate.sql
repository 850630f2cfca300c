-- Top 5 advertisers per segment by revenue per distinct impression served (0 for no clicks).
WITH i AS (
  SELECT * FROM impressions
  WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
    AND advertiser_id IS NOT NULL AND country_code <> ''
), c AS (
  SELECT * FROM ad_clicks
  WHERE impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
), shown AS (
  SELECT DISTINCT id, app_id, country_code, advertiser_id FROM i
), per_id AS (
  SELECT impression_id, sum(revenue) AS revenue FROM c GROUP BY impression_id
), r AS (
  SELECT s.app_id, s.country_code, s.advertiser_id,
         sum(coalesce(p.revenue, 0.0)) / count(*) AS rate
  FROM shown s LEFT JOIN per_id p ON s.id = p.impression_id
  GROUP BY s.app_id, s.country_code, s.advertiser_id
), k AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, country_code
                               ORDER BY rate DESC, advertiser_id) AS rank
  FROM r
)
SELECT app_id, country_code, list(advertiser_id ORDER BY rank) AS recommended_advertiser_ids
FROM k WHERE rank <= 5
GROUP BY app_id, country_code
