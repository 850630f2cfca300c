"""Streaming recommender: batches, late rows on either side, stop and restart."""

from __future__ import annotations

import os

from adrank.operators.cleaning import clean_inputs
from adrank.operators.rates import advertiser_rates
from adrank.plans.recommend import recommend
from adrank.schemas import CLICKS, IMPRESSIONS
from adrank.streaming import pair_state
from adrank.streaming.rates import RateTables, start_rates_stream
from adrank.streaming.sources import folder_stream

# Made-up rows: repeated ids, a click arriving before its impression, an
# infinite revenue, a NaN revenue and a NULL country.
IMPRESSION_BATCHES = [
    [("a", 1, "US", 10), ("b", 1, "US", 20), ("a", 1, "US", 10)],
    [("c", 1, "US", 30), ("d", 1, "DE", 10), ("e", 2, None, 10)],
    [("f", 1, "US", 40), ("g", 1, "US", 50), ("h", 1, "US", 60)],
    [("x", 3, "FR", 7), ("a", 1, "US", 11)],
]
CLICK_BATCHES = [
    [("a", 2.0), ("x", 1.5)],
    [("a", 4.0), ("b", 3.0), ("c", float("nan"))],
    [("c", 3.0), ("d", 1.0), ("f", 0.5), ("g", 0.5), ("h", 0.5)],
    [("x", 0.25), ("b", float("inf")), ("e", 9.0)],
]


def _land(spark, folder, rows, schema, i):
    ts = "timestamp'2026-03-02 00:00:00'"
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields[:-1])
    df = spark.createDataFrame(rows, ddl)
    df.selectExpr("*", f"{ts} AS event_time").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"part={i:03d}"))


def _run(spark, root, landing, n=5, compact_every=32):
    imps = folder_stream(spark, os.path.join(landing, "impressions"), IMPRESSIONS,
                         file_glob="*.parquet", max_files_per_trigger=1)
    clks = folder_stream(spark, os.path.join(landing, "clicks"), CLICKS,
                         file_glob="*.parquet", max_files_per_trigger=1)
    start_rates_stream(imps, clks, root, n, compact_every=compact_every).awaitTermination()
    return RateTables(spark, root)


def _static(spark, upto):
    imps = [r for batch in IMPRESSION_BATCHES[:upto] for r in batch]
    clks = [r for batch in CLICK_BATCHES[:upto] for r in batch]
    return (spark.createDataFrame(imps, "id string, app_id long, country_code string, advertiser_id long"),
            spark.createDataFrame(clks, "impression_id string, revenue double"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _lists(df):
    return sorted((r.app_id, r.country_code, tuple(r.recommended_advertiser_ids)) for r in df.collect())


def test_stream_equals_batch_across_restarts(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "stream")
    for i in range(2):
        _land(spark, os.path.join(landing, "impressions"), IMPRESSION_BATCHES[i], IMPRESSIONS, i)
        _land(spark, os.path.join(landing, "clicks"), CLICK_BATCHES[i], CLICKS, i)
    tables = _run(spark, root, landing)
    assert _rows(tables.current_rates()) == _rows(advertiser_rates(*clean_inputs(*_static(spark, 2))))

    for i in range(2, 4):
        _land(spark, os.path.join(landing, "impressions"), IMPRESSION_BATCHES[i], IMPRESSIONS, i)
        _land(spark, os.path.join(landing, "clicks"), CLICK_BATCHES[i], CLICKS, i)
    tables = _run(spark, root, landing)
    imps, clks = _static(spark, 4)
    assert _rows(tables.current_rates()) == _rows(advertiser_rates(*clean_inputs(imps, clks)))
    assert _lists(tables.current_recommendations()) == _lists(recommend(imps, clks))

    again = _run(spark, root, landing)
    assert _rows(again.current_rates()) == _rows(tables.current_rates())


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "stream")
    for i in range(4):
        _land(spark, os.path.join(landing, "impressions"), IMPRESSION_BATCHES[i], IMPRESSIONS, i)
        _land(spark, os.path.join(landing, "clicks"), CLICK_BATCHES[i], CLICKS, i)
    tables = _run(spark, root, landing)
    before = _rows(tables.current_rates())
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    # Forget that the last batch finished, as after a crash before its commit.
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    replayed = _run(spark, root, landing)
    assert _rows(replayed.current_rates()) == before
    imps, clks = _static(spark, 4)
    assert before == _rows(advertiser_rates(*clean_inputs(imps, clks)))


def test_compacted_totals_give_the_same_result(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "stream")
    for i in range(4):
        _land(spark, os.path.join(landing, "impressions"), IMPRESSION_BATCHES[i], IMPRESSIONS, i)
        _land(spark, os.path.join(landing, "clicks"), CLICK_BATCHES[i], CLICKS, i)
    tables = _run(spark, root, landing, compact_every=2)
    assert tables.totals.latest_batch() is not None
    imps, clks = _static(spark, 4)
    assert _rows(tables.current_rates()) == _rows(advertiser_rates(*clean_inputs(imps, clks)))
    assert _lists(tables.current_recommendations()) == _lists(recommend(imps, clks))


def test_merged_rows_of_earlier_batches_still_pair(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(pair_state, "MERGE_EVERY", 1)
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "stream")
    for i in range(4):
        _land(spark, os.path.join(landing, "impressions"), IMPRESSION_BATCHES[i], IMPRESSIONS, i)
        _land(spark, os.path.join(landing, "clicks"), CLICK_BATCHES[i], CLICKS, i)
    tables = _run(spark, root, landing)
    assert pair_state.PairState(spark, f"{root}/checkpoint").merged.latest_batch() is not None
    assert _lists(tables.current_recommendations()) == _lists(recommend(*_static(spark, 4)))


def test_first_batch_has_no_earlier_rows_to_match(spark, scratch_dir, monkeypatch):
    matches = []
    matched = pair_state.matched_clicks
    monkeypatch.setattr(pair_state, "matched_clicks", lambda *args: matches.append(1) or matched(*args))
    landing = os.path.join(scratch_dir, "landing")
    root = os.path.join(scratch_dir, "stream")
    _land(spark, os.path.join(landing, "impressions"), IMPRESSION_BATCHES[0], IMPRESSIONS, 0)
    _land(spark, os.path.join(landing, "clicks"), CLICK_BATCHES[0], CLICKS, 0)
    tables = _run(spark, root, landing)
    assert _lists(tables.current_recommendations()) == _lists(recommend(*_static(spark, 1)))
    assert len(matches) == 1
