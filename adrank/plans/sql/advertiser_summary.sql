-- Per advertiser of the clean impressions: reach, pairs, revenue, rate and top-5 appearances.
WITH i AS (
  SELECT * FROM impressions
  WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
    AND advertiser_id IS NOT NULL AND country_code <> ''
), c AS (
  SELECT * FROM ad_clicks
  WHERE impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
), a AS (
  SELECT advertiser_id, count(*) AS impression_rows FROM i GROUP BY advertiser_id
), sg AS (
  SELECT advertiser_id, count(*) AS segments
  FROM (SELECT DISTINCT advertiser_id, app_id, country_code FROM i)
  GROUP BY advertiser_id
), r AS (
  SELECT i.app_id, i.country_code, i.advertiser_id,
         count(*) AS impression_count, sum(c.revenue) AS total_revenue,
         sum(c.revenue) / count(*) AS rate
  FROM i JOIN c ON i.id = c.impression_id
  GROUP BY i.app_id, i.country_code, i.advertiser_id
), m AS (
  SELECT advertiser_id, sum(impression_count) AS click_rows, sum(total_revenue) AS total_revenue
  FROM r GROUP BY advertiser_id
), k AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, country_code
                               ORDER BY rate DESC, advertiser_id) AS rank
  FROM r
), rc AS (
  SELECT advertiser_id, count(*) AS recommended_in FROM k WHERE rank <= 5 GROUP BY advertiser_id
)
SELECT a.advertiser_id, a.impression_rows, sg.segments,
       CAST(coalesce(m.click_rows, 0) AS BIGINT) AS click_rows,
       coalesce(m.total_revenue, 0.0) AS total_revenue,
       m.total_revenue / m.click_rows AS rate,
       coalesce(rc.recommended_in, 0) AS recommended_in
FROM a
JOIN sg ON sg.advertiser_id = a.advertiser_id
LEFT JOIN m ON m.advertiser_id = a.advertiser_id
LEFT JOIN rc ON rc.advertiser_id = a.advertiser_id
