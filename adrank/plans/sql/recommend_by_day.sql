-- Top 5 advertisers per UTC serving day, app and country.
WITH i AS (
  SELECT * FROM impressions
  WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
    AND advertiser_id IS NOT NULL AND country_code <> ''
), c AS (
  SELECT * FROM ad_clicks
  WHERE impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
), r AS (
  SELECT CAST(timezone('UTC', i.event_time) AS DATE) AS day,
         i.app_id, i.country_code, i.advertiser_id,
         sum(c.revenue) / count(*) AS rate
  FROM i JOIN c ON i.id = c.impression_id
  GROUP BY ALL
), k AS (
  SELECT *, row_number() OVER (PARTITION BY day, app_id, country_code
                               ORDER BY rate DESC, advertiser_id) AS rank
  FROM r
)
SELECT day, app_id, country_code, list(advertiser_id ORDER BY rank) AS recommended_advertiser_ids
FROM k WHERE rank <= 5
GROUP BY day, app_id, country_code
