-- Matched pairs per segment and the lower median of their revenues (position ceil(n / 2)).
WITH i AS (
  SELECT * FROM impressions
  WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
    AND advertiser_id IS NOT NULL AND country_code <> ''
), c AS (
  SELECT * FROM ad_clicks
  WHERE impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
), j AS (
  SELECT i.app_id, i.country_code, c.revenue FROM i JOIN c ON i.id = c.impression_id
), n AS (
  SELECT app_id, country_code, count(*) AS click_rows FROM j GROUP BY app_id, country_code
), r AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, country_code ORDER BY revenue) AS pos FROM j
)
SELECT n.app_id, n.country_code, n.click_rows, r.revenue AS median_revenue
FROM n JOIN r ON r.app_id = n.app_id AND r.country_code = n.country_code
 AND r.pos = CAST(ceil(n.click_rows / 2) AS BIGINT)
