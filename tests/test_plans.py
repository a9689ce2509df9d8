"""Tests for the physical plan properties that the library relies on to scale."""

import re
from threading import Lock

import pytest

from paytide.jobs.publishing import ANALYSES, publish_analyses
from paytide.jobs.warehouse import load_feeds
from paytide.operators.picking import keep_first
from paytide.operators.report_tables import select_usable_tables, table_sizes
from paytide.operators.shares import with_shares
from paytide.operators.star import dim_date
from paytide.plans.catalog import named_queries
from paytide.session import stage
from paytide.sources.feeds import read_feed
from paytide.sources.store import Transaction
from tests.support.compare import get_physical_plan

QUERIES = named_queries()

NATIVE_QUERIES = [
    "anomaly_features",
    "calendar_growth",
    "contamination_flag",
    "divergence_streaks",
    "dominance_trend",
    "fiscal_year_summary",
    "growth_timeline",
    "market_share",
    "market_share_ranking",
    "series_metrics",
    "share_shift",
    "standardize_features",
    "ticket_size_trend",
    "zscore_anomalies",
    "zscore_timeline",
]
NUMPY_QUERIES = [
    "anomaly_chart_series",
    "explain_anomalies",
    "iterative_zscore_trim",
    "seasonal_median_polish",
]


@pytest.mark.parametrize("name", NATIVE_QUERIES + NUMPY_QUERIES)
def test_series_queries_scan_once_and_shuffle_once_by_market(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert re.search(r"Exchange (hash|range)partitioning\(market_id", plan)
    assert len(re.findall("Arrow|Python|Pandas", plan)) == (name in NUMPY_QUERIES)


def test_scan_applies_predicate_pushdown_and_column_pruning(spark, sample_dir):
    [scan] = re.findall(
        "FileScan.*", get_physical_plan(QUERIES["bank_league_table"](spark, sample_dir))
    )
    assert "EqualTo(payment_system,UPI)" in scan
    assert not re.search("payer_id|received_at|market_id", scan)


def test_fact_scans_panel_once_and_dim_date_reads_only_report_month(spark, sample_dir):
    panel_df = with_shares(read_feed(spark, sample_dir, "system_figures"))
    assert get_physical_plan(panel_df).count("FileScan") == 1
    assert re.findall("ReadSchema: (.*)", get_physical_plan(dim_date(panel_df))) == [
        "struct<report_month:date>"
    ]


def test_published_analyses_read_cached_fact_without_extra_shuffle(
    spark, sample_dir, tmp_path, monkeypatch
):
    feeds = (
        read_feed(spark, sample_dir, name)
        for name in ("monthly_figures", "system_figures")
    )
    warehouse = load_feeds(*feeds, None, str(tmp_path / "warehouse"))
    plans = {}
    # Plans are captured from stdout, which is shared by the threads that run the analyses.
    stdout_lock = Lock()

    def capture_plan(transaction, name, rows, file_format):
        with stdout_lock:
            plans[name] = get_physical_plan(rows)

    monkeypatch.setattr(Transaction, "replace", capture_plan)
    publish_analyses(spark, warehouse.root, str(tmp_path / "published"))
    assert set(plans) == set(ANALYSES)
    for name, plan in plans.items():
        downstream_plan, cache_scan, _ = plan.partition("InMemoryTableScan")
        assert cache_scan and not re.search("Exchange|FileScan", downstream_plan), name
        recomputed_subplan = re.search(
            "Exchange rangepartitioning.*?FileScan", plan, re.DOTALL
        )[0]
        assert "Join" not in recomputed_subplan, name


def test_tables_are_scanned_once_when_sizes_are_precomputed(spark, sample_dir):
    tables_df = read_feed(spark, sample_dir, "report_tables")
    plan = get_physical_plan(
        select_usable_tables(tables_df, stage(table_sizes(tables_df)))
    )
    assert len(re.findall(r"FileScan parquet \S*table_rows", plan)) == 1


def test_keep_first_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        keep_first(read_feed(spark, sample_dir, "payments"), ["market_id"], ["paid_at"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_fraud_type_filter_does_not_duplicate_tagging_expression(spark, sample_dir):
    assert (
        get_physical_plan(QUERIES["fraud_type_counts"](spark, sample_dir)).count(
            "fake link"
        )
        == 1
    )
