-- Country codes that are not exactly two ASCII upper-case letters.
SELECT country_code, count(*) AS row_count, country_code <> '' AS kept_by_cleaning
FROM impressions
WHERE country_code IS NOT NULL AND NOT regexp_full_match(country_code, '[A-Z]{2}')
GROUP BY country_code
