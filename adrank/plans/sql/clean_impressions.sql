-- Impressions kept by cleaning: every recommender field present, country not ''.
SELECT *
FROM impressions
WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
  AND advertiser_id IS NOT NULL AND country_code <> ''
