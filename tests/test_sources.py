"""Readers: empty arrays, truncated files, JSON lines, sparse keys, nested folders."""

from __future__ import annotations

import os

import pytest

from adrank.operators.cleaning import drop_incomplete
from adrank.plans import jobs
from adrank.schemas import CLICKS, IMPRESSIONS
from adrank.sources.tables import read_json


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_empty_array_with_schema_is_an_empty_table(spark, scratch_dir):
    _write(scratch_dir, "empty.json", "[]")
    df = read_json(spark, scratch_dir, CLICKS)
    assert df.columns == ["impression_id", "revenue", "event_time"]
    assert df.count() == 0


def test_truncated_file_is_an_error(spark, scratch_dir):
    # Made-up files; the second is deliberately cut off.
    _write(scratch_dir, "good.json", '[{"impression_id": "a", "revenue": 1.0}]')
    _write(scratch_dir, "bad.json", '[{"impression_id": "b", "rev')
    with pytest.raises(Exception):
        read_json(spark, scratch_dir, CLICKS).count()


def test_json_lines_need_multiline_off(spark, scratch_dir):
    _write(scratch_dir, "lines.json", '{"impression_id": "a", "revenue": 1.0}\n{"impression_id": "b", "revenue": 2.0}\n')
    assert read_json(spark, scratch_dir, CLICKS, multi_line=False).count() == 2


def test_sparse_extra_key_drops_rows_unless_subset(spark, scratch_dir):
    _write(scratch_dir, "sparse.json", '[{"a": 1, "x": 1}, {"a": 2}]')
    df = read_json(spark, scratch_dir)
    assert drop_incomplete(df).count() == 1
    assert drop_incomplete(df, subset=["a"]).count() == 2


def test_json_files_job_reads_nested_folders(spark, scratch_dir):
    imps = os.path.join(scratch_dir, "in", "impressions")
    clicks = os.path.join(scratch_dir, "in", "clicks")
    # Made-up deliveries in dated sub-folders, one with an extra key.
    _write(os.path.join(imps, "2026-03-02"), "a.json",
           '[{"id": "i1", "app_id": 1, "country_code": "US", "advertiser_id": 10, "placement": "top"},'
           ' {"id": "i2", "app_id": 1, "country_code": "US", "advertiser_id": 20}]')
    _write(os.path.join(imps, "2026-03-03"), "b.json",
           '[{"id": "i3", "app_id": 1, "country_code": "", "advertiser_id": 30}]')
    _write(os.path.join(clicks, "2026-03-02"), "c.json",
           '[{"impression_id": "i1", "revenue": 1.0}, {"impression_id": "i2", "revenue": 3.0},'
           ' {"impression_id": "i3", "revenue": 9.0}, {"impression_id": "i2", "revenue": NaN}]')
    out = jobs.run_json_files_job(spark, imps, clicks, os.path.join(scratch_dir, "out"))
    assert [tuple(r) for r in out.collect()] == [(1, "US", [20, 10])]
    assert IMPRESSIONS.fieldNames()[0] == "id"
