-- Impression ids occurring in two or more rows, with distinct copies and advertisers.
WITH rows AS (
  SELECT id, app_id, country_code, advertiser_id, event_time, count(*) AS n
  FROM impressions WHERE id IS NOT NULL
  GROUP BY ALL
)
SELECT id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       count(DISTINCT advertiser_id) AS advertisers
FROM rows
GROUP BY id
HAVING sum(n) >= 2
