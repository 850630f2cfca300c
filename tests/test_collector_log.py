"""The collector's log: late lines, repeated reports, reach and confidence."""

from __future__ import annotations

import datetime as dt
import random
from statistics import mean

from adrank.operators.collector_log import last_ad_before_click, rate_versions, rates_known_at
from adrank.operators.reach import daily_reach, reach_by_day_range
from adrank.schemas import IMPRESSIONS

T0 = dt.datetime(2026, 3, 2)
LOG = ("line_id bigint, kind string, impression_id string, app_id bigint, country_code string, advertiser_id bigint, "
       "revenue double, event_time timestamp, received_at timestamp")


def made_up_log(seed=1, size=400):
    """Made-up lines with ties in time, repeats, unknown ids, and full hours."""
    rng = random.Random(seed)
    out = []
    for i in range(size):
        event = T0 + dt.timedelta(minutes=10 * rng.randrange(300))
        received = event + dt.timedelta(minutes=10 * rng.choice([0, 0, 1, 7, 200]))
        if rng.random() < 0.5:
            out.append((i, "impression", f"i{rng.randrange(80)}", rng.choice([1, 2]), rng.choice(["US", "DE", ""]), rng.randrange(4), None, event, received))
        else:
            out.append((i, "click", f"i{rng.randrange(90)}", None, None, None, rng.choice([1.0, 0.5, None, float("nan")]), event, received))
    return out


def usable(log):
    ads = [r for r in log if r[1] == "impression" and r[4]]
    return ads, [r for r in log if r[1] == "click" and r[6] is not None and r[6] == r[6]]


def test_last_ad_equals_brute_force(spark):
    log = made_up_log()
    ads, clicks = usable(log)
    want = []
    for c in clicks:
        own = min((a for a in ads if a[2] == c[2]), default=None)
        if own:
            last = max((a for a in ads if a[3:5] == own[3:5] and a[7] <= c[7]), key=lambda a: (a[7], -a[0]), default=None)
            want.append((c[0], own[3], own[4], own[5], last and last[0], last and last[5]))
    got = [tuple(r) for r in last_ad_before_click(spark.createDataFrame(log, LOG)).collect()]
    assert sorted(got) == sorted(want) and any(r[4] is None for r in want)


def test_reports_can_be_repeated_as_of_any_hour(spark):
    log = made_up_log(2)
    versions = rate_versions(spark.createDataFrame(log, LOG)).persist()
    for hours in (0, 5, 20, 33, 60, 500):
        moment = T0 + dt.timedelta(hours=hours)
        ads, clicks = usable([r for r in log if r[8] <= moment])
        want = {}
        for a in ads:
            for c in clicks:
                if a[2] == c[2]:
                    want.setdefault((a[7].date(), *a[3:6]), []).append(c[6])
        got = {tuple(r)[:4]: (r.impression_count, r.total_revenue, r.rate) for r in rates_known_at(versions, moment).collect()}
        assert got == {k: (len(v), sum(v), sum(v) / len(v)) for k, v in want.items()}


def test_reach_is_close_to_exact_counts(spark):
    rng = random.Random(4)
    rows = [(f"i{i}", rng.randrange(9000), rng.choice(["US", "DE", "FR"]), rng.choice([1, 1, 1, 2]), T0 + dt.timedelta(days=rng.choice([0, 1, 2, 4]))) for i in range(60_000)]
    shown = {}
    for r in rows:
        shown.setdefault((r[3], r[4].date()), set()).add(r[1:3])
    days = sorted({d for _, d in shown})
    got = reach_by_day_range(daily_reach(spark.createDataFrame(rows, IMPRESSIONS))).collect()
    assert len(got) == 2 * len(days) * (len(days) + 1) // 2
    for r in got:
        inside = set().union(*(s for (a, d), s in shown.items() if a == r.advertiser_id and r.first_day <= d <= r.last_day))
        both = shown.get((r.advertiser_id, r.first_day), set()) & shown.get((r.advertiser_id, r.last_day), set())
        assert abs(r.estimated_segments - len(inside)) <= 0.05 * len(inside)
        assert abs(r.estimated_kept_segments - len(both)) <= 0.05 * len(inside)
