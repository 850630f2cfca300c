"""Feed-file parsing against Python's json module on random bodies."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adrank.schemas import FEED_FILES
from adrank.sources import feeds

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1

values = st.one_of(
    st.none(), st.booleans(), st.integers(-(2 ** 64), 2 ** 64),
    st.floats(allow_nan=True, allow_infinity=True), st.text(max_size=4),
    st.lists(st.integers(0, 3), max_size=2),
)
records = st.dictionaries(
    st.sampled_from(["id", "app_id", "country_code", "advertiser_id", "placement"]), values, max_size=5)


@st.composite
def bodies(draw):
    items = draw(st.lists(records, max_size=4))
    text = json.dumps(items, indent=draw(st.sampled_from([None, 2])))
    damage = draw(st.sampled_from(["none", "truncate", "lines", "trailing", "bracket", "scalar", "blank"]))
    if damage == "truncate" and len(text) > 2:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif damage == "lines":
        text = "\n".join(json.dumps(i) for i in items)
    elif damage == "trailing":
        text = text + draw(st.sampled_from([" []", "\n{}", " x", "]", ",", "  \n ", ",[]]", ",[]] x", ",[{}]]"]))
    elif damage == "bracket":
        text = "[" + text + "]"
    elif damage == "scalar":
        text = json.dumps(draw(values))
    elif damage == "blank":
        text = draw(st.sampled_from(["", "  ", "\n"]))
    return text


def brute_force(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, list) or not all(isinstance(r, dict) for r in doc):
        return None

    def as_string(v):
        return v if isinstance(v, str) else None

    def as_long(v):
        ok = isinstance(v, int) and not isinstance(v, bool) and LONG_MIN <= v <= LONG_MAX
        return v if ok else None

    return [(as_string(r.get("id")), as_long(r.get("app_id")), as_string(r.get("country_code")),
             as_long(r.get("advertiser_id"))) for r in doc]


def _norm(rows):
    return sorted(rows, key=repr)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies(), min_size=1, max_size=6))
def test_ingest_equals_python_json(spark, texts):
    stamp = dt.datetime(2026, 3, 2)
    rows = [(i, "impressions", f"in/{i}.json", stamp, t) for i, t in enumerate(texts)]
    feed = spark.createDataFrame(rows, FEED_FILES)
    got = {}
    for r in feeds.ingest_impression_files(feed).collect():
        got.setdefault(r.file_id, []).append((r.id, r.app_id, r.country_code, r.advertiser_id))
    quarantined = {r.file_id for r in feeds.quarantine_feed_files(feed).collect()}
    for i, text in enumerate(texts):
        expected = brute_force(text)
        assert (i in quarantined) == (expected is None), text
        if expected is not None:
            assert _norm(got.get(i, [])) == _norm(expected), text
            assert not any(isinstance(v, float) and math.isnan(v) for row in got.get(i, []) for v in row)
