SELECT line_id, kind, impression_id, app_id, country_code, advertiser_id, revenue, event_time, received_at
FROM ad_log
WHERE received_at <= event_time + INTERVAL 24 HOURS
QUALIFY row_number() OVER (
    PARTITION BY kind, impression_id, app_id, country_code, advertiser_id, revenue, event_time
    ORDER BY received_at, line_id
) = 1
