-- Segments whose top-5 cut splits advertisers with equal rates.
WITH i AS (
  SELECT * FROM impressions
  WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
    AND advertiser_id IS NOT NULL AND country_code <> ''
), c AS (
  SELECT * FROM ad_clicks
  WHERE impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
), r AS (
  SELECT i.app_id, i.country_code, i.advertiser_id,
         count(*) AS impression_count, sum(c.revenue) AS total_revenue,
         sum(c.revenue) / count(*) AS rate
  FROM i JOIN c ON i.id = c.impression_id
  GROUP BY i.app_id, i.country_code, i.advertiser_id
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY app_id, country_code
                                     ORDER BY rate DESC, advertiser_id) AS INTEGER) AS rank
  FROM r
), cut AS (
  SELECT a.app_id, a.country_code, a.rate
  FROM k a JOIN k b
    ON a.app_id = b.app_id AND a.country_code = b.country_code AND b.rank = 6
  WHERE a.rank = 5 AND a.rate = b.rate
)
SELECT cut.app_id, cut.country_code, cut.rate AS cutoff_rate,
       count(*) AS tied_advertisers, count(*) FILTER (WHERE k.rank <= 5) AS kept
FROM cut JOIN k
  ON k.app_id = cut.app_id AND k.country_code = cut.country_code AND k.rate = cut.rate
GROUP BY cut.app_id, cut.country_code, cut.rate
