-- Daily rate per advertiser key with the previous day that had pairs and the change since.
WITH i AS (
  SELECT * FROM impressions
  WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
    AND advertiser_id IS NOT NULL AND country_code <> ''
), c AS (
  SELECT * FROM ad_clicks
  WHERE impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
), d AS (
  SELECT CAST(timezone('UTC', i.event_time) AS DATE) AS day,
         i.app_id, i.country_code, i.advertiser_id,
         sum(c.revenue) / count(*) AS rate
  FROM i JOIN c ON i.id = c.impression_id
  GROUP BY ALL
), t AS (
  SELECT *,
         lag(day) OVER (PARTITION BY app_id, country_code, advertiser_id ORDER BY day) AS previous_day,
         lag(rate) OVER (PARTITION BY app_id, country_code, advertiser_id ORDER BY day) AS previous_rate
  FROM d
)
SELECT day, app_id, country_code, advertiser_id, rate, previous_day, previous_rate,
       rate - previous_rate AS rate_change
FROM t
