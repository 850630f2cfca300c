"""Files-to-files jobs: empty outputs, quarantine, agreement with the in-memory plan."""

from __future__ import annotations

import glob
import json
import os

from adrank.plans import jobs, runs
from adrank.sources import feeds, tables


def _data_files(path):
    return [f for f in glob.glob(os.path.join(path, "**", "*"), recursive=True)
            if os.path.isfile(f) and not os.path.basename(f).startswith((".", "_"))]


def test_tables_job_with_no_slots_writes_empty_outputs(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "job")
    back = jobs.run_tables_job(spark, tables.table_path(sf001, "impressions"),
                               tables.table_path(sf001, "ad_clicks"), out, n=0)
    assert back.count() == 0
    arrays = _data_files(jobs.array_path(out))
    assert len(arrays) == 1 and open(arrays[0], encoding="utf-8").read().strip() == "[]"
    lines = [line for f in _data_files(jobs.lines_path(out)) for line in open(f, encoding="utf-8")]
    assert not [line for line in lines if line.strip()]


def test_tables_job_outputs_agree(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "job")
    back = jobs.run_tables_job(spark, tables.table_path(sf001, "impressions"),
                               tables.table_path(sf001, "ad_clicks"), out, num_files=3)
    elements = [e for f in _data_files(jobs.array_path(out))
                for e in json.load(open(f, encoding="utf-8"))]
    from_array = sorted((e["app_id"], e["country_code"], tuple(e["recommended_advertiser_ids"]))
                        for e in elements)
    from_lines = sorted((r.app_id, r.country_code, tuple(r.recommended_advertiser_ids))
                        for r in back.collect())
    expected = sorted((r.app_id, r.country_code, tuple(r.recommended_advertiser_ids))
                      for r in runs.recommend_advertisers(spark, sf001).collect())
    assert from_array == from_lines == expected


def test_feed_job_quarantines_malformed_current_files(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "feed-job")
    feed = tables.feed_files(spark, sf001)
    jobs.run_feed_job(spark, feed, out)
    kept = spark.read.parquet(os.path.join(out, "quarantine"))
    assert kept.columns == ["file_id", "feed", "path", "body"]
    listed = sorted(r.file_id for r in feeds.quarantine_feed_files(feed).collect())
    assert sorted(r.file_id for r in kept.collect()) == listed and listed


def test_command_line_tables_job(spark, sf001, scratch_dir):
    from adrank.__main__ import main

    out = os.path.join(scratch_dir, "cli")
    assert main(["tables", "--impressions", tables.table_path(sf001, "impressions"),
                 "--clicks", tables.table_path(sf001, "ad_clicks"), "--output", out, "-n", "3"]) == 0
    back = spark.read.schema("app_id long, country_code string, recommended_advertiser_ids array<long>") \
        .json(jobs.lines_path(out))
    expected = runs.recommend_advertisers(spark, sf001, n=3)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))


def test_ingest_job_writes_records_and_quarantine(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "ingest")
    feed = tables.feed_files(spark, sf001)
    back = jobs.run_ingest_job(spark, feed, "impressions", out)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, feeds.ingest_impression_files(feed).collect()), key=repr)
    kept = spark.read.parquet(os.path.join(out, "quarantine"))
    listed = feeds.quarantine_feed_files(feed).where("feed = 'impressions'")
    assert sorted(r.file_id for r in kept.collect()) == sorted(r.file_id for r in listed.collect())
    assert kept.columns == ["file_id", "feed", "path", "body"]


def test_command_line_feed_and_json_jobs(spark, sf001, scratch_dir):
    from adrank.__main__ import main
    from adrank.sources import sinks

    feed_out = os.path.join(scratch_dir, "feed")
    assert main(["feed", "--feed-files", tables.table_path(sf001, "feed_files"),
                 "--output", feed_out]) == 0
    assert os.path.isdir(os.path.join(feed_out, "quarantine"))
    assert _data_files(jobs.array_path(feed_out))

    folder = os.path.join(scratch_dir, "json-in")
    sinks.write_json_array(tables.impressions(spark, sf001), os.path.join(folder, "impressions"), ["id"], 2)
    sinks.write_json_array(tables.clicks(spark, sf001), os.path.join(folder, "clicks"), ["impression_id"], 2)
    json_out = os.path.join(scratch_dir, "json-out")
    assert main(["json", "--impressions", os.path.join(folder, "impressions"),
                 "--clicks", os.path.join(folder, "clicks"), "--output", json_out]) == 0
    back = spark.read.schema("app_id long, country_code string, recommended_advertiser_ids array<long>") \
        .json(jobs.lines_path(json_out))
    expected = runs.recommend_advertisers(spark, sf001)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))


def test_ingest_job_runs_again_after_a_stop_between_its_writes(spark, sf001, scratch_dir):
    feed, out = tables.feed_files(spark, sf001), os.path.join(scratch_dir, "again")
    want = sorted(map(str, jobs.run_ingest_job(spark, feed, "clicks", os.path.join(scratch_dir, "once")).collect()))
    spark.range(3).write.parquet(f"{out}/quarantine")
    assert sorted(map(str, jobs.run_ingest_job(spark, feed, "clicks", out).collect())) == want
