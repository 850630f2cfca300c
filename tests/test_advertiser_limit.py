"""Recommendations with a limit per advertiser, against the best possible total."""

from __future__ import annotations

import itertools
import math
import random
import warnings
from collections import Counter

import pytest

from adrank.operators.rates import advertiser_rates
from adrank.plans import runs
from adrank.plans.advertiser_limit import place_within_limit, recommend_within_limit
from adrank.schemas import CLICKS, IMPRESSIONS

RATES = "app_id long, country_code string, advertiser_id long, rate double"


def best_total(rates, places, limit):
    """The highest total, by trying every list of every segment."""
    totals = {(): 0.0}
    for segment in sorted({r[:2] for r in rates}):
        own = [(r[2], r[3]) for r in rates if r[:2] == segment]
        lists = [c for k in range(places + 1) for c in itertools.combinations(own, k)]
        after = {}
        for used, total in totals.items():
            for chosen in lists:
                counts = Counter(dict(used)) + Counter(a for a, _ in chosen)
                if max(counts.values(), default=0) <= limit:
                    key = tuple(sorted(counts.items()))
                    after[key] = max(after.get(key, 0.0), total + sum(r for _, r in chosen))
        totals = after
    return max(totals.values())


def check_limits(rows, places, limit):
    assert max(Counter(r[:2] for r in rows).values()) <= places
    assert max(Counter(r[2] for r in rows).values()) <= limit
    assert len({r[:3] for r in rows}) == len(rows)


@pytest.mark.parametrize("seed, places, limit", [(1, 2, 2), (2, 1, 1), (3, 3, 2)])
def test_total_is_close_to_the_best(spark, seed, places, limit):
    rng = random.Random(seed)
    rates = [(s, "US", a, rng.choice([-1.0, 0.0, 0.5, 2.0, rng.expovariate(1)])) for s in range(6) for a in rng.sample(range(5), 4)]
    rows = [tuple(r) for r in place_within_limit(spark.createDataFrame(rates, RATES), places, limit).collect()]
    check_limits(rows, places, limit)
    assert set(rows) <= set(rates)
    assert sum(r[3] for r in rows) >= 0.99 * best_total(rates, places, limit)


def test_equal_rates_fill_all_places(spark):
    rates = [(s, "US", a, 1.0) for s in range(200) for a in range(20)]
    rows = [tuple(r) for r in place_within_limit(spark.createDataFrame(rates, RATES), 5, 10).collect()]
    check_limits(rows, 5, 10)
    assert len(rows) >= 0.99 * 20 * 10


def test_warns_when_nothing_is_proven(spark):
    rates = [(s, "US", a, 1.0 + a) for s in range(20) for a in range(4)]
    with pytest.warns(UserWarning, match="of the highest total"):
        rows = place_within_limit(spark.createDataFrame(rates, RATES), 2, 3, max_rounds=1).collect()
    check_limits([tuple(r) for r in rows], 2, 3)


def test_whole_tables(spark, sf01):
    with warnings.catch_warnings():
        warnings.simplefilter("error", UserWarning)
        lists = runs.recommend_with_advertiser_limit(spark, sf01).collect()
    rates = {tuple(r)[:3]: r.rate for r in advertiser_rates(
        runs.clean_impressions(spark, sf01), runs.clean_clicks(spark, sf01).where("abs(revenue) < double('inf')")).collect()}
    assert {tuple(r)[:2] for r in lists} == {k[:2] for k in rates} and len(lists) == len({k[:2] for k in rates})
    entries = [(r.app_id, r.country_code, a) for r in lists for a in r.recommended_advertiser_ids]
    check_limits(entries, 5, math.ceil(len(lists) / 20))
    for r in lists:
        own = r.recommended_advertiser_ids
        assert own == sorted(own, key=lambda a: (-rates[(r.app_id, r.country_code, a)], a))


def test_segments_without_gain_and_empty_logs(spark):
    ads = spark.createDataFrame([("a", 1, "US", 1, None), ("b", 2, "US", 1, None)], IMPRESSIONS)
    clicks = spark.createDataFrame([("a", -1.0, None), ("b", float("inf"), None)], CLICKS)
    assert [tuple(r) for r in recommend_within_limit(ads, clicks).collect()] == [(1, "US", [])]
    assert recommend_within_limit(ads, clicks.limit(0)).count() == 0
