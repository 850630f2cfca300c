"""Unit cases for the individual steps, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from adrank.operators.cleaning import clean_clicks, clean_impressions, drop_incomplete
from adrank.operators.matching import click_impression_join, join_on
from adrank.operators.ranking import collect_ordered, top_n, with_rank
from adrank.operators.rates import revenue_totals, with_rate
from adrank.sources.tables import read_json


def test_missing_path_fails(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        read_json(spark, f"{scratch_dir}/no-such-folder")


def test_incomplete_rows_lack_a_value_or_have_nan(spark):
    rows = [("a", 0.0), ("b", None), (None, 3.5), ("c", float("nan")), ("", float("-inf"))]
    df = spark.createDataFrame(rows, "name string, amount double")
    assert sorted(r.name for r in drop_incomplete(df).collect()) == ["", "a"]
    assert sorted(r.name for r in drop_incomplete(df, subset=["name"]).collect()) == ["", "a", "b", "c"]


def test_join_multiplies_repeated_keys_and_skips_nulls(spark):
    left = spark.createDataFrame([("k",), ("k",), ("K",), (None,)], "own string")
    right = spark.createDataFrame([("k",), ("k",), ("k",), (None,), ("z",)], "other string")
    assert [tuple(r) for r in join_on(left, right, "own", "other").collect()] == [("k", "k")] * 6


def test_top_n_follows_the_rank_column(spark):
    df = spark.range(1, 8).withColumnRenamed("id", "rank")
    assert [top_n(df, n).count() for n in (-1, 0, 3, 7, 50)] == [0, 0, 3, 7, 7]


def test_lists_without_a_rank_are_in_id_order(spark):
    rows = [(seg, "BR", adv) for seg in (8, 9) for adv in (70, 5, 600 + seg)]
    df = spark.createDataFrame(rows, "app_id long, country_code string, advertiser_id long")
    out = collect_ordered(df, ["app_id", "country_code"], "advertiser_id", alias="ids").collect()
    assert {r.app_id: r.ids for r in out} == {8: [5, 70, 608], 9: [5, 70, 609]}


def test_ranks_start_anew_in_every_group(spark):
    df = spark.createDataFrame([("x", 0.5), ("x", 9.0), ("y", 2.0), ("x", 4.0)], "team string, points double")
    ranked = {(r.team, r.points): r.rank for r in with_rank(df, ["team"], [F.desc("points")]).collect()}
    assert ranked == {("x", 9.0): 1, ("x", 4.0): 2, ("x", 0.5): 3, ("y", 2.0): 1}


def test_rate_is_total_revenue_over_pairs(spark):
    rows = [(3, "FR", 11, r) for r in (0.25, 0.25, 1.0)] + [(3, "FR", 12, -0.5)]
    df = spark.createDataFrame(rows, "app_id long, country_code string, advertiser_id long, revenue double")
    rates = {r.advertiser_id: (r.impression_count, r.total_revenue, r.rate) for r in with_rate(revenue_totals(df)).collect()}
    assert rates == {11: (3, 1.5, 0.5), 12: (1, -0.5, -0.5)}


def test_rate_of_zero_count_is_null(spark):
    df = spark.createDataFrame([(1, 0, 5.0)], "k int, impression_count long, total_revenue double")
    assert with_rate(df).first().rate is None


def test_cleaning_keeps_odd_but_present_values(spark):
    imps = spark.createDataFrame(
        [("a", 1, "US", 1), ("b", 1, "", 1), ("c", 1, " us", 1), ("d", None, "US", 1),
         ("e", 1, None, 1), ("f", 1, "ＵＳ", 1), ("a", 1, "US", 1)],
        "id string, app_id long, country_code string, advertiser_id long",
    )
    assert sorted(r.id for r in clean_impressions(imps).collect()) == ["a", "a", "c", "f"]
    assert sorted(r.id for r in clean_impressions(imps, keep_empty_country=True).collect()) == [
        "a", "a", "b", "c", "f"]
    clicks = spark.createDataFrame(
        [("a", 1.0), (None, 1.0), ("a", None), ("a", float("nan")), ("a", -2.0), ("a", 0.0),
         ("a", float("inf"))],
        "impression_id string, revenue double",
    )
    assert clean_clicks(clicks).count() == 4


def test_join_multiplies_repeats_and_matches_exactly(spark):
    imps = spark.createDataFrame(
        [("a", 1, "US", 1, None), ("a", 1, "US", 1, None), ("b", 1, "US", 2, None)],
        "id string, app_id long, country_code string, advertiser_id long, event_time timestamp",
    )
    clicks = spark.createDataFrame(
        [("a", 1.0, None), ("a", 2.0, None), ("a", 3.0, None), ("A", 1.0, None), ("b ", 1.0, None)],
        "impression_id string, revenue double, event_time timestamp",
    )
    joined = click_impression_join(imps, clicks)
    assert joined.count() == 6
    assert joined.columns == ["id", "app_id", "country_code", "advertiser_id", "impression_time",
                              "impression_id", "revenue", "click_time"]


def test_window_group_limit_is_planned(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("g"), F.col("id").alias("v"))
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("v"))))
    plan = top_n(ranked, 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_join_on_same_named_keys(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "id string, x int")
    right = spark.createDataFrame([("a", 10), ("a", 11), (None, 12)], "id string, y int")
    joined = join_on(left, right, "id", "id")
    assert sorted((r.x, r.y) for r in joined.collect()) == [(1, 10), (1, 11)]


def test_rate_trend_uses_the_previous_active_day(spark):
    import datetime as dt

    from adrank.operators.rates import rate_trend

    d = dt.date(2026, 3, 2)
    # Made-up daily rates for two advertiser keys; key 1 skips a day.
    daily = spark.createDataFrame(
        [(d, 1, "US", 1, 2.0), (d + dt.timedelta(days=2), 1, "US", 1, 3.5), (d, 1, "US", 2, 1.0)],
        "day date, app_id long, country_code string, advertiser_id long, rate double",
    )
    got = {(r.advertiser_id, r.day): (r.previous_day, r.previous_rate, r.rate_change)
           for r in rate_trend(daily).collect()}
    assert got[(1, d)] == (None, None, None)
    assert got[(1, d + dt.timedelta(days=2))] == (d, 2.0, 1.5)
    assert got[(2, d)] == (None, None, None)
