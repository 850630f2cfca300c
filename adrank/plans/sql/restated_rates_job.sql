-- Every version of the daily advertiser rates: one per full hour at which pairs became known.
WITH i AS (
  SELECT *, CAST(event_time AS DATE) AS day FROM ad_log
  WHERE kind = 'impression' AND impression_id IS NOT NULL AND app_id IS NOT NULL
    AND country_code IS NOT NULL AND advertiser_id IS NOT NULL AND country_code <> ''
), c AS (
  SELECT * FROM ad_log
  WHERE kind = 'click' AND impression_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)
), pairs AS (
  SELECT i.day, i.app_id, i.country_code, i.advertiser_id, c.revenue,
         date_trunc('hour', greatest(i.received_at, c.received_at) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND) AS known_from
  FROM i JOIN c ON c.impression_id = i.impression_id
), hours AS (
  SELECT day, app_id, country_code, advertiser_id, known_from, count(*) AS pairs, sum(revenue) AS revenue
  FROM pairs GROUP BY ALL
)
SELECT day, app_id, country_code, advertiser_id, known_from, lead(known_from) OVER w AS known_until,
       CAST(sum(pairs) OVER w AS BIGINT) AS impression_count, sum(revenue) OVER w AS total_revenue,
       sum(revenue) OVER w / sum(pairs) OVER w AS rate
FROM hours
WINDOW w AS (PARTITION BY day, app_id, country_code, advertiser_id ORDER BY known_from)
