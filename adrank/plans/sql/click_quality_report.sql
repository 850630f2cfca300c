-- One-row quality report over the whole click table.
WITH i AS (
  SELECT * FROM impressions
  WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
    AND advertiser_id IS NOT NULL AND country_code <> ''
), c AS (
  SELECT * FROM ad_clicks
  WHERE impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
), ids AS (SELECT DISTINCT id FROM i)
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE impression_id IS NULL) AS null_impression_id,
       count(*) FILTER (WHERE revenue IS NULL) AS null_revenue,
       count(*) FILTER (WHERE isnan(revenue)) AS nan_revenue,
       count(*) FILTER (WHERE isinf(revenue)) AS infinite_revenue,
       count(*) FILTER (WHERE revenue < 0 AND NOT isinf(revenue)) AS negative_revenue,
       count(*) FILTER (WHERE revenue = 0) AS zero_revenue,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_clicks)) AS repeated_rows,
       (SELECT count(*) FROM c) AS kept_rows,
       (SELECT count(*) FROM c ANTI JOIN ids ON c.impression_id = ids.id) AS unmatched_rows
FROM ad_clicks
