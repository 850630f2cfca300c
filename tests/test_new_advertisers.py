"""Suggestions of advertisers that a segment has never shown."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from adrank.plans import runs
from adrank.plans.new_advertisers import suggest_new_advertisers
from adrank.schemas import CLICKS, IMPRESSIONS

T0 = dt.datetime(2026, 3, 2)


def made_up_logs(seed=5):
    """Made-up logs of four days; one segment has shown every advertiser, and one revenue is infinite."""
    rng = random.Random(seed)
    ads = [(f"i{k}", rng.choice([1, 2, 3]), rng.choice(["US", "DE"]), rng.randrange(12), T0 + dt.timedelta(hours=rng.randrange(96))) for k in range(60)]
    ads += [(f"all{a}", 9, "US", a, T0) for a in range(12)]
    clicks = [(rng.choice(ads), rng.choice([0.5, 1.0, 4.0, -1.0])) for _ in range(80)]
    clicks = [(ad[0], revenue, ad[4] + dt.timedelta(hours=rng.choice([0, 5, 30]))) for ad, revenue in clicks]
    return ads, clicks + [("all3", float("inf"), T0)]


def brute_force(ads, clicks, n, advertiser_weight=5.0, segment_weight=20.0):
    by_id = {a[0]: a for a in ads}
    pairs = [(by_id[c[0]], c) for c in clicks if c[0] in by_id and abs(c[1]) != float("inf")]
    latest = max(a[4].date() for a, _ in pairs)
    known = [(a, c[1]) for a, c in pairs if max(a[4], c[2]).date() < latest]
    mean = sum(r for _, r in known) / len(known)
    earned = defaultdict(list)
    for a, r in known:
        earned[a[3]].append(r)
    usual = {k: (sum(v) + advertiser_weight * mean) / (len(v) + advertiser_weight) for k, v in earned.items()}
    shown, above = defaultdict(set), defaultdict(list)
    for a in ads:
        if a[4].date() < latest:
            shown[a[1:3]].add(a[3])
    for a, r in known:
        above[a[1:3]].append(r - usual[a[3]])
    rows = {}
    for segment, old in shown.items():
        new = sorted((k for k in usual if k not in old), key=lambda k: (-usual[k], k))[:n]
        part = sum(above[segment]) / (len(above[segment]) + segment_weight)
        rows |= {(*segment, i): (k, usual[k] + part) for i, k in enumerate(new, 1)}
    return rows


@pytest.mark.parametrize("n", [2, 5])
def test_equals_brute_force(spark, n):
    ads, clicks = made_up_logs()
    got = suggest_new_advertisers(spark.createDataFrame(ads, IMPRESSIONS), spark.createDataFrame(clicks, CLICKS), n)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    want = brute_force(ads, clicks, n)
    assert got.keys() == want.keys() and not any(k[0] == 9 for k in got)
    for key, (advertiser, rate) in want.items():
        assert got[key][0] == advertiser and got[key][1] == pytest.approx(rate)


def test_revenues_of_the_latest_day_change_nothing(spark):
    ads, clicks = made_up_logs()
    last = T0 + dt.timedelta(days=3)
    ads.append(("last", 1, "US", 1, last))
    clicks.append(("last", 1.0, last))
    raised = [(i, r * 100 if t >= last else r, t) for i, r, t in clicks]
    rows = [sorted(map(tuple, suggest_new_advertisers(spark.createDataFrame(ads, IMPRESSIONS), spark.createDataFrame(c, CLICKS)).collect()))
            for c in (clicks, raised)]
    assert rows[0] == rows[1]


def test_without_earlier_clicks(spark):
    ads, clicks = made_up_logs()
    none = spark.createDataFrame([], CLICKS)
    assert suggest_new_advertisers(spark.createDataFrame(ads, IMPRESSIONS), none).count() == 0


def test_suggestions_earn_twice_the_average(spark, sf01):
    ads, clicks = runs.clean_impressions(spark, sf01), runs.clean_clicks(spark, sf01)
    pairs = ads.alias("i").join(clicks.alias("c"), ads.id == clicks.impression_id).where("abs(revenue) < double('inf')")
    pairs.selectExpr("date(i.event_time) AS day", "advertiser_id", "revenue").createOrReplaceTempView("matched")
    actual = spark.sql("SELECT advertiser_id, avg(revenue) AS actual FROM matched WHERE day = (SELECT max(day) FROM matched) GROUP BY 1")
    suggested = runs.suggest_new_advertisers(spark, sf01).join(actual, "advertiser_id")
    assert suggested.selectExpr("avg(actual)").first()[0] >= 2 * actual.selectExpr("avg(actual)").first()[0]
