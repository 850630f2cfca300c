-- Complete impressions; the empty country is kept as a country of its own.
SELECT *
FROM impressions
WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
  AND advertiser_id IS NOT NULL
