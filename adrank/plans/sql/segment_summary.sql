-- Per segment of the clean impressions: rows, advertisers, matched pairs and revenue.
WITH i AS (
  SELECT * FROM impressions
  WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
    AND advertiser_id IS NOT NULL AND country_code <> ''
), c AS (
  SELECT * FROM ad_clicks
  WHERE impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
), s AS (
  SELECT app_id, country_code, count(*) AS impression_rows,
         count(DISTINCT advertiser_id) AS advertisers
  FROM i GROUP BY app_id, country_code
), m AS (
  SELECT i.app_id, i.country_code, count(*) AS click_rows, sum(c.revenue) AS total_revenue
  FROM i JOIN c ON i.id = c.impression_id
  GROUP BY i.app_id, i.country_code
)
SELECT s.app_id, s.country_code, s.impression_rows, s.advertisers,
       coalesce(m.click_rows, 0) AS click_rows,
       coalesce(m.total_revenue, 0.0) AS total_revenue,
       coalesce(m.click_rows, 0) > 0 AS recommended
FROM s LEFT JOIN m ON s.app_id = m.app_id AND s.country_code = m.country_code
