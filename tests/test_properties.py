"""The recommender against a brute-force model on random small logs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adrank.plans.recommend import recommend

IDS = ["a", "b", "c", "A", "b ", None]
COUNTRIES = ["US", "DE", "", " us", None]
# Revenues are multiples of 1/4 (sums are exact in any order) plus the odd values.
REVENUES = st.one_of(
    st.integers(-8, 40).map(lambda q: q / 4),
    st.sampled_from([float("nan"), float("inf"), None]),
)

impression_rows = st.lists(
    st.tuples(st.sampled_from(IDS), st.sampled_from([1, 2, None]), st.sampled_from(COUNTRIES),
              st.sampled_from([10, 20, 30, 40, None])),
    max_size=14,
)
click_rows = st.lists(st.tuples(st.sampled_from(IDS), REVENUES), max_size=14)


def brute_force(impressions, clicks, n, ties):
    imps = [r for r in impressions if None not in r and r[2] != ""]
    clks = [r for r in clicks if r[0] is not None and r[1] is not None and not math.isnan(r[1])]
    totals = {}
    for i_id, app, country, adv in imps:
        for c_id, revenue in clks:
            if i_id == c_id:
                count, total = totals.get((app, country, adv), (0, 0.0))
                totals[(app, country, adv)] = (count + 1, total + revenue)
    segments = {}
    for (app, country, adv), (count, total) in totals.items():
        segments.setdefault((app, country), []).append((total / count, adv))
    out = {}
    for seg, rows in segments.items():
        rows.sort(key=lambda r: (-r[0], r[1]))
        rates = [r[0] for r in rows]
        kept = []
        for pos, (rate, adv) in enumerate(rows, start=1):
            if ties == "row_number":
                rank = pos
            elif ties == "rank":
                rank = 1 + sum(1 for r in rates if r > rate)
            else:
                rank = 1 + len({r for r in rates if r > rate})
            if rank <= n:
                kept.append(adv)
        if kept:
            out[seg] = kept
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(impression_rows, click_rows, st.integers(-1, 4), st.sampled_from(["row_number", "rank", "dense_rank"]))
def test_recommend_equals_brute_force(spark, impressions, clicks, n, ties):
    imps = spark.createDataFrame(impressions, "id string, app_id long, country_code string, advertiser_id long")
    clks = spark.createDataFrame(clicks, "impression_id string, revenue double")
    got = {(r.app_id, r.country_code): list(r.recommended_advertiser_ids)
           for r in recommend(imps, clks, n=n, ties=ties).collect()}
    assert got == brute_force(impressions, clicks, n, ties)
