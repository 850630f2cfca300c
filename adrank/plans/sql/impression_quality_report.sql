-- One-row quality report over the whole impression table.
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE app_id IS NULL) AS null_app_id,
       count(*) FILTER (WHERE country_code IS NULL) AS null_country_code,
       count(*) FILTER (WHERE advertiser_id IS NULL) AS null_advertiser_id,
       count(*) FILTER (WHERE country_code = '') AS empty_country_code,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM impressions)) AS repeated_rows,
       count(*) FILTER (WHERE id IS NOT NULL AND app_id IS NOT NULL AND country_code IS NOT NULL
                          AND advertiser_id IS NOT NULL AND country_code <> '') AS kept_rows
FROM impressions
