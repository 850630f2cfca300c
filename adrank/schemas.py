"""Column names and fixed schemas of the ad logs.

The recommender only needs four impression columns and two click columns;
the tables carry an ``event_time`` too, which the daily and streaming jobs use.
Ids are ``bigint`` because that is what JSON inference gives for integers.
"""

from pyspark.sql import types as T

SEGMENT = ["app_id", "country_code"]
RATE_KEY = ["app_id", "country_code", "advertiser_id"]

IMPRESSION_FIELDS = ["id", "app_id", "country_code", "advertiser_id"]
CLICK_FIELDS = ["impression_id", "revenue"]

IMPRESSION_RECORD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("advertiser_id", T.LongType()),
    ]
)

CLICK_RECORD = T.StructType(
    [
        T.StructField("impression_id", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

IMPRESSIONS = T.StructType(
    IMPRESSION_RECORD.fields + [T.StructField("event_time", T.TimestampType())]
)
CLICKS = T.StructType(CLICK_RECORD.fields + [T.StructField("event_time", T.TimestampType())])

FEED_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

AD_LOG = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("impression_id", T.StringType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RECOMMENDATIONS = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("recommended_advertiser_ids", T.ArrayType(T.LongType())),
    ]
)

RATES = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("advertiser_id", T.LongType()),
        T.StructField("impression_count", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("rate", T.DoubleType()),
    ]
)
