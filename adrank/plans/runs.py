"""Table-level entry points: each reads the log tables stored under ``base_dir``.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds
``impressions.parquet``, ``ad_clicks.parquet`` and ``feed_files.parquet``,
and returns a DataFrame over the whole tables.  Those that write files take
an optional output location; without one they write to a fresh folder under
the session's checkpoint folder.  They are thin: the work lives
in :mod:`adrank.operators`, :mod:`adrank.plans.recommend` and the source
modules, which take DataFrames and can be used on any other input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrank.operators import approx, cleaning, collector_log, confidence, matching, quality, rates, reach, summaries
from adrank.operators.ranking import collect_ordered
from adrank.plans import history, jobs
from adrank.plans import recommend as rec
from adrank.plans.advertiser_limit import recommend_within_limit
from adrank.plans.dated_snapshots import DatedSnapshots, publish_daily_snapshots
from adrank.plans.new_advertisers import suggest_new_advertisers as suggest
from adrank.plans.refresh import RecommendationRefresh, run_refresh_job
from adrank.plans.serving import serving_lists
from adrank.plans.upsert import RatesLedger, not_yet_applied, run_daily_upsert
from adrank.schemas import CLICKS, FEED_FILES, IMPRESSIONS, RECOMMENDATIONS, SEGMENT
from adrank.sources import feeds, sinks, tables
from adrank.storage import fresh_dir, session_setting
from adrank.streaming.daily import DailyTables, start_daily_stream
from adrank.streaming.ingest import IngestTables, start_ingest_stream
from adrank.streaming.log_cleanup import CleanLog, clean_up_by_day
from adrank.streaming.rates import RateTables, start_rates_stream
from adrank.streaming.sources import table_stream

RECOMMENDATIONS_CSV = T.StructType(
    [
        T.StructField("app_id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("recommended_advertiser_ids", T.StringType()),
    ]
)


def _logs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.impressions(spark, base_dir), tables.clicks(spark, base_dir)


def _clean_logs(spark: SparkSession, base_dir: str,
                keep_empty_country: bool = False) -> tuple[DataFrame, DataFrame]:
    impressions, clicks = _logs(spark, base_dir)
    return cleaning.clean_inputs(impressions, clicks, keep_empty_country)


def clean_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions the recommender keeps (complete, non-empty country)."""
    return cleaning.clean_impressions(tables.impressions(spark, base_dir))


def clean_impressions_keep_empty_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete impressions, keeping the empty country as a country of its own."""
    return cleaning.clean_impressions(tables.impressions(spark, base_dir), keep_empty_country=True)


def clean_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks with an impression id and a real (non-NULL, non-NaN) revenue."""
    return cleaning.clean_clicks(tables.clicks(spark, base_dir))


def click_impression_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every matched (impression, click) pair of the cleaned logs."""
    return matching.click_impression_join(*_clean_logs(spark, base_dir))


def advertiser_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched clicks, revenue and revenue per click per app, country and advertiser."""
    return rates.advertiser_rates(*_clean_logs(spark, base_dir))


def daily_advertiser_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched clicks, revenue and rate per UTC serving day and advertiser key."""
    return rates.daily_advertiser_rates(*_clean_logs(spark, base_dir))


def rank_advertisers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every advertiser of every segment with its distinct position by rate."""
    return rec.ranked_rates(*_logs(spark, base_dir))


def top_advertisers_rows(spark: SparkSession, base_dir: str, n: int = rec.DEFAULT_N) -> DataFrame:
    """The top ``n`` rate rows of every segment, with rank."""
    return rec.top_advertiser_rows(*_logs(spark, base_dir), n)


def best_advertiser_per_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The single best advertiser of every segment."""
    return rec.best_advertiser(*_logs(spark, base_dir))


def segment_advertiser_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every advertiser with a matched click in a segment, ascending."""
    segment_rates = rates.advertiser_rates(*_clean_logs(spark, base_dir))
    return collect_ordered(segment_rates, SEGMENT, "advertiser_id", alias="advertiser_ids")


def recommend_advertisers(spark: SparkSession, base_dir: str, n: int = rec.DEFAULT_N) -> DataFrame:
    """The flagship: best ``n`` advertisers by revenue per click per app and country."""
    return rec.recommend(*_logs(spark, base_dir), n=n)


def recommend_dense_rank(spark: SparkSession, base_dir: str, n: int = rec.DEFAULT_N) -> DataFrame:
    """Advertisers whose rate is among the ``n`` best distinct rates of their segment."""
    return rec.recommend(*_logs(spark, base_dir), n=n, ties="dense_rank")


def recommend_rank_with_gaps(spark: SparkSession, base_dir: str, n: int = rec.DEFAULT_N) -> DataFrame:
    """The top ``n`` plus everyone tied with the ``n``-th advertiser."""
    return rec.recommend(*_logs(spark, base_dir), n=n, ties="rank")


def recommend_keep_empty_country(spark: SparkSession, base_dir: str,
                                 n: int = rec.DEFAULT_N) -> DataFrame:
    """The flagship with the empty country kept as a segment of its own."""
    return rec.recommend(*_logs(spark, base_dir), n=n, keep_empty_country=True)


def recommend_per_impression_rate(spark: SparkSession, base_dir: str,
                                  n: int = rec.DEFAULT_N) -> DataFrame:
    """The recommender scored by revenue per distinct impression served."""
    return rec.recommend_per_impression(*_logs(spark, base_dir), n)


def recommend_by_day(spark: SparkSession, base_dir: str, n: int = rec.DEFAULT_N) -> DataFrame:
    """Top ``n`` advertisers per UTC serving day, app and country."""
    return rec.recommend_by_day(*_logs(spark, base_dir), n)


def tied_cutoff_segments(spark: SparkSession, base_dir: str, n: int = rec.DEFAULT_N) -> DataFrame:
    """Segments where the top-``n`` cut splits advertisers with equal rates."""
    return rec.tied_cutoff_segments(*_logs(spark, base_dir), n)


def orphan_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean clicks whose impression id matches no clean impression."""
    impressions, clicks = _clean_logs(spark, base_dir)
    return matching.orphan_clicks(impressions, clicks)


def impression_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row quality report on the impression table."""
    return quality.impression_quality_report(tables.impressions(spark, base_dir))


def click_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row quality report on the click table."""
    impressions, clicks = _logs(spark, base_dir)
    return quality.click_quality_report(clicks, impressions)


def duplicate_impression_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impression ids delivered more than once."""
    return quality.duplicate_impression_ids(tables.impressions(spark, base_dir))


def country_code_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country codes that are not two ASCII upper-case letters, with counts."""
    return quality.country_code_anomalies(tables.impressions(spark, base_dir))


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, advertisers, matched clicks and revenue per segment."""
    return summaries.segment_summary(*_clean_logs(spark, base_dir))


def advertiser_summary(spark: SparkSession, base_dir: str, n: int = rec.DEFAULT_N) -> DataFrame:
    """Reach, clicks, revenue, rate and recommendation count per advertiser."""
    return summaries.advertiser_summary(*_clean_logs(spark, base_dir), n=n)



def feed_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation of every current delivered file."""
    return feeds.feed_file_report(tables.feed_files(spark, base_dir))


def feed_file_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths delivered more than once, their current version and whether the content changed."""
    return feeds.feed_file_versions(tables.feed_files(spark, base_dir))


def quarantine_feed_files(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Keep the current delivered files that are not a JSON array of objects, bodies included,
    as a table at ``output``; return their listing (file_id, feed, path) read back."""
    output = output or fresh_dir(spark, "quarantine")
    sinks.write_table(feeds.quarantined_files(tables.feed_files(spark, base_dir)), output)
    return spark.read.parquet(output).drop("body")


def ingest_impression_files(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Ingest the impression files into a records table (malformed ones quarantined); read it back."""
    output = output or fresh_dir(spark, "ingest-impressions")
    return jobs.run_ingest_job(spark, tables.feed_files(spark, base_dir), "impressions", output)


def ingest_impression_files_json_lines(spark: SparkSession, base_dir: str,
                                       output: str | None = None) -> DataFrame:
    """Ingest impression files written as a JSON array or as JSON lines; read the records back."""
    output = output or fresh_dir(spark, "ingest-impressions-lines")
    return jobs.run_ingest_job(spark, tables.feed_files(spark, base_dir), "impressions", output,
                               allow_json_lines=True)


def ingest_click_files(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Ingest the click files into a records table (malformed ones quarantined); read it back."""
    output = output or fresh_dir(spark, "ingest-clicks")
    return jobs.run_ingest_job(spark, tables.feed_files(spark, base_dir), "clicks", output)


def export_recommendations_json_lines(spark: SparkSession, base_dir: str,
                                      output: str | None = None) -> DataFrame:
    """Write the flagship recommendations as JSON lines and read them back."""
    output = output or fresh_dir(spark, "recommendations-json-lines")
    sinks.write_json_lines(recommend_advertisers(spark, base_dir), output)
    return sinks.read_json_lines(spark, output, RECOMMENDATIONS)


def export_recommendations_json_array(spark: SparkSession, base_dir: str,
                                      output: str | None = None, num_files: int = 1) -> DataFrame:
    """Write the flagship recommendations as indented JSON arrays and read them back."""
    output = output or fresh_dir(spark, "recommendations-json-array")
    sinks.write_json_array(recommend_advertisers(spark, base_dir), output, SEGMENT, num_files)
    return sinks.read_json_array(spark, output, RECOMMENDATIONS)


def export_recommendations_csv(spark: SparkSession, base_dir: str,
                               output: str | None = None) -> DataFrame:
    """Write the flagship recommendations as one CSV file with a header and read it back.

    The id list becomes one comma-joined text field; rows are sorted by app
    and country.
    """
    output = output or fresh_dir(spark, "recommendations-csv")
    flat = recommend_advertisers(spark, base_dir).withColumn(
        "recommended_advertiser_ids", F.array_join("recommended_advertiser_ids", ",")
    )
    sinks.write_csv(flat, output, order_by=SEGMENT)
    return sinks.read_csv(spark, output, RECOMMENDATIONS_CSV)


def write_rates_table(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Persist the per-advertiser rates as a Parquet table (replacing it) and read it back."""
    output = output or fresh_dir(spark, "advertiser-rates")
    sinks.write_table(advertiser_rates(spark, base_dir), output)
    return spark.read.parquet(output)


def recommend_tables_job(spark: SparkSession, base_dir: str, output: str | None = None,
                         n: int = rec.DEFAULT_N) -> DataFrame:
    """The whole batch job over the stored tables; returns the JSON-lines output read back."""
    output = output or fresh_dir(spark, "recommend-tables-job")
    return jobs.run_tables_job(
        spark, tables.table_path(base_dir, "impressions"), tables.table_path(base_dir, "ad_clicks"),
        output, n,
    )


def recommend_job(spark: SparkSession, base_dir: str, output: str | None = None,
                  n: int = rec.DEFAULT_N) -> DataFrame:
    """The whole batch job over the delivered feed files; returns the JSON lines read back."""
    output = output or fresh_dir(spark, "recommend-job")
    return jobs.run_feed_job(spark, tables.feed_files(spark, base_dir), output, n)


def _stream_recommender(spark: SparkSession, base_dir: str, root: str | None, n: int):
    root = root or fresh_dir(spark, "stream-recommender")
    start_rates_stream(
        table_stream(spark, base_dir, "impressions", IMPRESSIONS),
        table_stream(spark, base_dir, "ad_clicks", CLICKS),
        root, n,
    ).awaitTermination()
    return RateTables(spark, root)


def stream_advertiser_rates(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the streaming recommender over the stored logs; return its running rates."""
    return _stream_recommender(spark, base_dir, root, rec.DEFAULT_N).current_rates()


def stream_recommend_advertisers(spark: SparkSession, base_dir: str, root: str | None = None,
                                 n: int = rec.DEFAULT_N) -> DataFrame:
    """Run the streaming recommender over the stored logs; return its published lists."""
    return _stream_recommender(spark, base_dir, root, n).current_recommendations()


def approx_distinct_advertisers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct advertisers per app of the cleaned impressions (HLL++)."""
    return approx.approx_distinct_advertisers(clean_impressions(spark, base_dir))


def approx_median_click_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched pairs and the (lower) median pair revenue per segment."""
    return approx.median_click_revenue(*_clean_logs(spark, base_dir))


def sampled_recommendations(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                            seed: int = 0, n: int = rec.DEFAULT_N) -> DataFrame:
    """Top ``n`` per segment from a ``fraction`` sample of impression ids on both logs."""
    impressions, clicks = approx.sample_by_impression(*_clean_logs(spark, base_dir), fraction, seed)
    return rec.recommend(impressions, clicks, n, clean=False)


def cumulative_rates_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge each UTC day's matched pairs into a running totals table; return the final table."""
    ledger = RatesLedger(spark, root or fresh_dir(spark, "cumulative-rates"))
    impressions, clicks = _clean_logs(spark, base_dir)
    new = not_yet_applied(ledger, impressions)
    if new.isEmpty():
        return ledger.current()
    return run_daily_upsert(ledger, rates.daily_advertiser_rates(new, clicks))


def stream_ingest_impression_files(spark: SparkSession, base_dir: str,
                                   root: str | None = None) -> DataFrame:
    """Ingest the delivered impression files as a stream; return the current record table."""
    root = root or fresh_dir(spark, "stream-ingest")
    start_ingest_stream(table_stream(spark, base_dir, "feed_files", FEED_FILES), root).awaitTermination()
    return IngestTables(spark, root).records()


def stream_recommend_by_day_watermark(spark: SparkSession, base_dir: str, root: str | None = None,
                                      n: int = rec.DEFAULT_N, delay: str = "1 hour",
                                      grace: str = "1 day") -> DataFrame:
    """Stream the logs with an event-time watermark; return the lists of the days made final."""
    root = root or fresh_dir(spark, "stream-daily")
    start_daily_stream(
        table_stream(spark, base_dir, "impressions", IMPRESSIONS),
        table_stream(spark, base_dir, "ad_clicks", CLICKS),
        root, n, delay, grace,
    ).awaitTermination()
    return DailyTables(spark, root).final_days()


def advertiser_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue per click of every advertiser key beside its previous active day's."""
    return rates.rate_trend(rates.daily_advertiser_rates(*_clean_logs(spark, base_dir)))


def backtest_recommendations(spark: SparkSession, base_dir: str, n: int = rec.DEFAULT_N) -> DataFrame:
    """Each day's clicks and revenue, and the part that the lists known before it would have caught."""
    return history.backtest(*_clean_logs(spark, base_dir), n)


def predict_next_day_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted and actual revenue per click of every advertiser key on the latest day."""
    return history.predict_next_day(*_clean_logs(spark, base_dir))


def ingest_feeds_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Load both feeds into record and quarantine tables; report files and records per day."""
    output = output or fresh_dir(spark, "ingest-feeds")
    return jobs.run_ingest_feeds_job(spark, tables.feed_files(spark, base_dir), output)


def refresh_recommendations_job(spark: SparkSession, base_dir: str, root: str | None = None,
                                n: int = rec.DEFAULT_N) -> DataFrame:
    """Apply the delivered files day by day; return every list that changed, and when."""
    refresh = RecommendationRefresh(spark, root or fresh_dir(spark, "refresh-recommendations"), n)
    return run_refresh_job(refresh, tables.feed_files(spark, base_dir))


def recommendation_snapshots_job(spark: SparkSession, base_dir: str, root: str | None = None,
                                 n: int = rec.DEFAULT_N, keep: int = 3) -> DataFrame:
    """Publish a snapshot of the recommendations for every day; return the newest ``keep``."""
    snapshots = DatedSnapshots(spark, root or fresh_dir(spark, "recommendation-snapshots"), keep)
    return publish_daily_snapshots(snapshots, *_logs(spark, base_dir), n)


def last_ad_before_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click of the collector's log beside the last ad served in its segment before it."""
    return collector_log.last_ad_before_click(tables.collector_log(spark, base_dir))


def restated_rates_job(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Store every version of the daily rates, as late lines came in, as a table; read it back."""
    output = output or fresh_dir(spark, "restated-rates")
    sinks.write_table(collector_log.rate_versions(tables.collector_log(spark, base_dir)), output)
    return spark.read.parquet(output)


def recommend_by_lower_bound(spark: SparkSession, base_dir: str, n: int = rec.DEFAULT_N) -> DataFrame:
    """The best advertisers of every segment by the revenue per click they reach with confidence."""
    return confidence.recommend_by_lower_bound(*_clean_logs(spark, base_dir), n)


def serving_lists_job(spark: SparkSession, base_dir: str, output: str | None = None,
                      n: int = rec.DEFAULT_N) -> DataFrame:
    """Write a full list for every segment as JSON lines and JSON arrays; read the lines back."""
    output = output or fresh_dir(spark, "serving-lists")
    schema = T.StructType([*RECOMMENDATIONS.fields, T.StructField("own_count", T.LongType())])
    sinks.write_json_lines(serving_lists(*_clean_logs(spark, base_dir), n), jobs.lines_path(output))
    written = sinks.read_json_lines(spark, jobs.lines_path(output), schema)
    sinks.write_json_array(written, jobs.array_path(output), SEGMENT)
    return written


def reach_by_day_range(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Store a daily reach summary per advertiser; estimate its reach in every range of days from them."""
    output = output or fresh_dir(spark, "daily-reach")
    sinks.write_table(reach.daily_reach(clean_impressions(spark, base_dir)), output)
    return reach.reach_by_day_range(spark.read.parquet(output))


def stream_log_cleanup_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream the collector's log day by day; return it without lines sent again and very late ones."""
    clean = CleanLog(spark, root or fresh_dir(spark, "log-cleanup"))
    with session_setting(spark, "spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism)):
        return clean_up_by_day(tables.collector_log(spark, base_dir), clean)


def suggest_new_advertisers(spark: SparkSession, base_dir: str, n: int = rec.DEFAULT_N) -> DataFrame:
    """Advertisers never shown in a segment that can be expected to earn most per click there."""
    return suggest(*_clean_logs(spark, base_dir), n)


def recommend_with_advertiser_limit(spark: SparkSession, base_dir: str, n: int = rec.DEFAULT_N) -> DataFrame:
    """Lists that earn most in total while no advertiser is in more than a twentieth of them."""
    return recommend_within_limit(*_clean_logs(spark, base_dir), n)
