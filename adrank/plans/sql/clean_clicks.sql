-- Clicks kept by cleaning: an impression id and a revenue that is neither NULL nor NaN.
SELECT *
FROM ad_clicks
WHERE impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
