"""Feed-file parsing: well-formedness and the strict field type rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adrank.schemas import FEED_FILES
from adrank.sources import feeds

T0 = dt.datetime(2026, 3, 2)

# Made-up delivered bodies, including deliberately broken ones.
BODIES = {
    1: '[{"id": "a", "app_id": 1, "country_code": "US", "advertiser_id": 5, "extra": [1, {"x": 2}]}]',
    2: '[{"id": 7, "app_id": "1", "country_code": true, "advertiser_id": 5.5}]',
    3: ' \n [ ] \n',
    4: '[{"id": "a"}] [{"id": "b"}]',
    5: '[{"id": "a"}]]',
    6: '{"id": "a"}\n{"id": "b"}',
    7: '[{"id": "a"}, 3]',
    8: '[{"id": "a"}, null]',
    9: '[{"id": "a"',
    10: '',
    11: None,
    13: '[{"id": "a"}],[]]',
    14: '[{"id": "a"}],[]] garbage',
    15: '{"id": "a"},{}] garbage',
    12: '[{"id": "\\u00e9\\n", "app_id": 9223372036854775808, "country_code": "\\uff35S"}]',
}
CLICK_BODIES = {
    21: '[{"impression_id": "a", "revenue": NaN}, {"impression_id": "b", "revenue": "NaN"},'
        ' {"impression_id": "c", "revenue": 3}, {"impression_id": "d", "revenue": -Infinity},'
        ' {"impression_id": "e", "revenue": "0.5"}, {"impression_id": "f"}]',
}


@pytest.fixture()
def feed(spark):
    rows = [(i, "impressions", f"in/{i}.json", T0, b) for i, b in BODIES.items()]
    rows += [(i, "clicks", f"in/c{i}.json", T0, b) for i, b in CLICK_BODIES.items()]
    return spark.createDataFrame(rows, FEED_FILES)


def test_only_single_arrays_of_objects_are_well_formed(feed):
    listed = {r.file_id for r in feeds.quarantine_feed_files(feed).collect()}
    assert listed == {4, 5, 6, 7, 8, 9, 10, 11, 13, 14, 15}


def test_fields_of_the_wrong_json_type_are_null(feed):
    rows = {r.file_id: tuple(r)[1:] for r in feeds.ingest_impression_files(feed).collect()}
    assert rows[1] == ("a", 1, "US", 5)
    assert rows[2] == (None, None, None, None)
    assert rows[12] == ("é\n", None, "ＵS", None)
    assert 3 not in rows


def test_click_revenue_keeps_bare_nan_and_drops_quoted_numbers(feed):
    got = {r.impression_id: r.revenue for r in feeds.ingest_click_files(feed).collect()}
    assert got["a"] != got["a"]
    assert got["b"] is None and got["e"] is None and got["f"] is None
    assert got["c"] == 3.0 and got["d"] == float("-inf")


def test_json_lines_variant_accepts_lines(feed):
    ids = sorted(r.id for r in feeds.ingest_impression_files(feed, allow_json_lines=True).collect()
                 if r.file_id in (6, 13, 14, 15))
    assert ids == ["a", "b"]


def test_report_counts_records_and_complete_ones(feed):
    report = {r.file_id: (r.well_formed, r.records, r.complete_records)
              for r in feeds.feed_file_report(feed).collect()}
    assert report[1] == (True, 1, 1)
    assert report[2] == (True, 1, 0)
    assert report[3] == (True, 0, 0)
    assert report[9] == (False, 0, 0)
    assert report[21] == (True, 6, 2)


def test_only_standard_json_is_well_formed(spark):
    # Made-up bodies; the first five are damaged on purpose.
    bad = ["[{'id': 'a'}]", '[{"revenue": +INF}]', '[{"revenue": INF}]', '[{"revenue": -INF}]', '[{"revenue": +1}]']
    good = ['[{"revenue": NaN}]', '[{"revenue": -Infinity}]', '[{"revenue": 1e+2}]', '[{"id": "+INF \\" + \'x\'"}]', "[]"]
    rows = [(i, "clicks", f"p{i}", body) for i, body in enumerate(bad + good)]
    files = spark.createDataFrame(rows, "file_id long, feed string, path string, body string").withColumn(
        "received_at", F.lit("2026-03-02 00:00:00").cast("timestamp"))
    report = {r.file_id: r.well_formed for r in feeds.feed_file_report(files).collect()}
    assert report == {i: i >= len(bad) for i in range(len(rows))}
