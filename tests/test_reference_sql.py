"""Every table-level query equals its SQL statement on the samples."""

from __future__ import annotations

import pytest

from adrank.plans import runs
from adrank.plans.reference_sql import available, reference_sql
from compare import assert_same


#: Jobs whose result is that of another query, written somewhere and read back.
SAME_RESULT = {
    "export_recommendations_json_lines": "recommend_advertisers",
    "export_recommendations_json_array": "recommend_advertisers",
    "recommend_tables_job": "recommend_advertisers",
    "stream_recommend_advertisers": "recommend_advertisers",
    "write_rates_table": "advertiser_rates",
    "stream_advertiser_rates": "advertiser_rates",
    "cumulative_rates_upsert": "advertiser_rates",
    "stream_ingest_impression_files": "ingest_impression_files",
}


@pytest.mark.parametrize("name", [n for n in available() if hasattr(runs, n)])
def test_query_matches_sql(spark, sf01, name):
    assert_same(getattr(runs, name)(spark, sf01), sf01, reference_sql(name))


@pytest.mark.parametrize("name", ["feed_file_report", "ingest_click_files",
                                  "ingest_impression_files_json_lines", "feed_file_versions"])
def test_feed_queries_match_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same(getattr(runs, name)(spark, odd), odd, reference_sql(name))
