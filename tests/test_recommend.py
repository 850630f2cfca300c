"""The recommender end to end on a hand-worked case, plus its laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adrank.plans.recommend import per_impression_rates, recommend
from adrank.operators.rates import advertiser_rates
from adrank.operators.cleaning import clean_inputs

# A made-up, hand-worked case: a plain match, impressions without clicks, two
# clicks on one impression, tied rates, a repeated impression id, empty and
# NULL countries, a NULL revenue and an orphan click.
IMPRESSIONS = [
    ("i1", 1, "US", 10), ("i2", 1, "US", 10), ("i3", 1, "US", 10),
    ("i4", 1, "US", 20), ("i5", 1, "US", 30), ("i6", 1, "US", 40),
    ("i7", 1, "DE", 10), ("i7", 1, "DE", 10), ("i8", 1, "DE", 10),
    ("i9", 2, "US", 10), ("i10", 1, "", 10), ("i11", 1, None, 10), ("i12", 1, "US", 50),
]
CLICKS = [
    ("i1", 6.0), ("i4", 2.0), ("i4", 6.0), ("i5", 4.0), ("i6", 1.0), ("i7", 1.0),
    ("i8", 4.0), ("i10", 9.0), ("i11", 9.0), ("i12", None), ("zz", 9.0),
]


@pytest.fixture()
def logs(spark):
    imps = spark.createDataFrame(
        IMPRESSIONS, "id string, app_id long, country_code string, advertiser_id long")
    clicks = spark.createDataFrame(CLICKS, "impression_id string, revenue double")
    return imps, clicks


def _lists(df):
    return {(r.app_id, r.country_code): list(r.recommended_advertiser_ids) for r in df.collect()}


def test_rates_by_hand(logs):
    rates = advertiser_rates(*clean_inputs(*logs))
    got = sorted(tuple(r) for r in rates.collect())
    assert got == [
        (1, "DE", 10, 3, 6.0, 2.0),
        (1, "US", 10, 1, 6.0, 6.0),
        (1, "US", 20, 2, 8.0, 4.0),
        (1, "US", 30, 1, 4.0, 4.0),
        (1, "US", 40, 1, 1.0, 1.0),
    ]


@pytest.mark.parametrize("n,ties,expected", [
    (2, "row_number", [10, 20]),
    (2, "rank", [10, 20, 30]),
    (2, "dense_rank", [10, 20, 30]),
    (3, "row_number", [10, 20, 30]),
    (3, "rank", [10, 20, 30]),
    (3, "dense_rank", [10, 20, 30, 40]),
])
def test_tie_policies(logs, n, ties, expected):
    lists = _lists(recommend(*logs, n=n, ties=ties))
    assert lists == {(1, "US"): expected, (1, "DE"): [10]}


def test_empty_country_variant(logs):
    lists = _lists(recommend(*logs, n=2, keep_empty_country=True))
    assert lists[(1, "")] == [10]
    assert (1, None) not in lists


def test_per_impression_rate_changes_winners(logs):
    from adrank.plans.recommend import recommend_per_impression

    lists = _lists(recommend_per_impression(*logs, n=2))
    assert lists[(1, "US")] == [20, 30]
    assert lists[(2, "US")] == [10]
    rates = per_impression_rates(*clean_inputs(*logs))
    de = rates.where((F.col("country_code") == "DE")).first()
    assert (de.impression_count, de.total_revenue) == (2, 5.0)


def test_non_positive_n_gives_nothing(logs):
    assert recommend(*logs, n=0).count() == 0
    assert recommend(*logs, n=-1).count() == 0


def test_infinite_revenue_ranks_first(spark):
    imps = spark.createDataFrame([("a", 1, "US", 1), ("b", 1, "US", 2)],
                                 "id string, app_id long, country_code string, advertiser_id long")
    clicks = spark.createDataFrame([("a", 5.0), ("b", float("inf"))], "impression_id string, revenue double")
    assert _lists(recommend(imps, clicks)) == {(1, "US"): [2, 1]}


def test_laws_on_sample(spark, sf01):
    from adrank.sources import tables

    imps, clicks = tables.impressions(spark, sf01), tables.clicks(spark, sf01)
    five = _lists(recommend(imps, clicks, n=5))
    six = _lists(recommend(imps, clicks, n=6))
    gaps = _lists(recommend(imps, clicks, n=5, ties="rank"))
    dense = _lists(recommend(imps, clicks, n=5, ties="dense_rank"))
    shuffled = _lists(recommend(imps.repartition(13), clicks.repartition(5), n=5))
    assert five == shuffled
    assert set(five) == set(six) == set(gaps) == set(dense)
    for key, ids in five.items():
        assert len(ids) == len(set(ids)) <= 5
        assert six[key][: len(ids)] == ids
        assert gaps[key][: len(ids)] == ids
        assert dense[key][: len(gaps[key])] == gaps[key]


def test_flagship_plan_shape(spark, sf01):
    from adrank.sources import tables

    recs = recommend(tables.impressions(spark, sf01), tables.clicks(spark, sf01))
    plan = recs._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") <= 5
