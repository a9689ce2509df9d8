"""Streams give the batch answer, however their input is cut up and wherever they are stopped."""

from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from paytide.jobs.cleaning import UNREADABLE_FILES
from paytide.jobs.revisions import REJECTED_REVISIONS
from paytide.operators.anomalies import FEATURES, anomaly_features
from paytide.operators.payments import rollup_transactions
from paytide.operators.series import MONTH_KEY, series_metrics
from paytide.plans.catalog import sql_definitions
from paytide.plans.streams import queries
from paytide.sources import store as store_module
from paytide.sources.store import Store
from paytide.streaming import anomalies, figures, news, payments
from paytide.streaming.arrivals import replay_feed, stream_feed
from tests.support import brute_force
from tests.support.awkward import make_edge_case_feeds
from tests.support.builders import (
    MONTHLY_HEADER,
    feed,
    make_figure_rows,
    month,
    workbook,
    write_feed,
    write_files,
)
from tests.support.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def deliver(spark, tmp_path):
    """Drop one more file of a feed, start the job again, and return the store once it has caught up."""
    inbox = tmp_path / "inbox"
    location = str(tmp_path / "store")

    def run(start, name, rows) -> Store:
        write_feed(inbox / f"{len(list(inbox.glob('*')))}.parquet", name, rows)
        start(stream_feed(spark, str(inbox), name), location).awaitTermination()
        return Store(spark, location)

    return run


@contextmanager
def stopped(monkeypatch, after_publishing: bool):
    """Stop a stream just before or just after a batch is published, before Spark records the batch."""
    revise = Store.revise

    @contextmanager
    def failing(store, **notes):
        with revise(store, **notes) as draft:
            yield draft
            if not after_publishing:
                raise InterruptedError
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patched.setattr(Store, "revise", failing)
        yield


@pytest.mark.parametrize("files", [1, 12])
def test_a_replay_delivers_every_row_in_three_batches(spark, tmp_path, files):
    rows, batches = make_figure_rows(range(60)), []
    for number in range(files):
        write_feed(
            tmp_path / f"monthly_figures.parquet/{number}.parquet",
            "monthly_figures",
            rows[number::files],
        )
    writer = replay_feed(spark, str(tmp_path), "monthly_figures").writeStream.trigger(
        availableNow=True
    )
    writer.foreachBatch(
        lambda batch, _: batches.append(batch.collect())
    ).start().awaitTermination()
    assert len(batches) == 3
    assert_same_rows(
        [row for batch in batches for row in batch],
        feed(spark, "monthly_figures", rows),
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_payments_count_once_across_a_stop(
    spark, deliver, monkeypatch, after_publishing
):
    rows = make_edge_case_feeds()["payments"]
    with stopped(monkeypatch, after_publishing):
        deliver(payments.roll_up_payments, "payments", rows[:400])
    store = deliver(payments.roll_up_payments, "payments", rows[300:])
    expected = rollup_transactions(feed(spark, "payments", rows)).drop(
        "volume_mn", "value_cr"
    )
    assert_same_rows(store.read(payments.LIVE_ROLLUP), expected)
    assert (
        "RocksDBStateStoreProvider"
        in Path(store.root, "_checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stored_totals_are_added_up_and_written_after_one_shuffle(deliver, monkeypatch):
    rows = make_edge_case_feeds()["payments"]
    plans = []
    write_totals = store_module.write_files

    def record(totals, *where):
        plans.append(get_physical_plan(totals))
        write_totals(totals, *where)

    deliver(payments.roll_up_payments, "payments", rows[:400])
    monkeypatch.setattr(store_module, "write_files", record)
    store = deliver(payments.roll_up_payments, "payments", rows[300:])

    [plan] = plans
    merging = plan.partition("Union")[0]
    assert (
        merging.count("Exchange")
        == merging.count("Sort")
        == merging.count("Sort [key_part")
        == 1
    )
    files = [
        len(list(Path(folder).glob("*.parquet")))
        for folder in store.paths(payments.LIVE_ROLLUP)
    ]
    assert max(files) == store_module.MIN_BUCKETS


def test_totals_keep_null_groups_through_repeats_and_empty_batches(deliver):
    def paid(payment_id, market, system, bank, amount, time=datetime(2023, 4, 9)):
        return (
            payment_id,
            market,
            time,
            datetime(2023, 5, 1),
            system,
            bank,
            None,
            amount,
        )

    # These payments are made up for the test.
    first = [
        paid(1, 1, None, None, None),
        paid(2, None, "UPI", "a", 5),
        paid(3, 2, "UPI", "a", None),
    ]
    later = [
        paid(4, 1, None, None, None),
        paid(5, None, "UPI", "a", 7),
        paid(6, 2, "UPI", "", 1),
    ]
    for rows in ([], first * 2, first + later, [paid(7, 1, "UPI", "a", 1, time=None)]):
        store = deliver(payments.roll_up_payments, "payments", rows)
    assert_same_rows(
        store.read(payments.LIVE_ROLLUP),
        [
            (1, month(0), None, 2, None, 0),
            (None, month(0), "UPI", 2, 12, 1),
            (2, month(0), "UPI", 2, 1, 2),
        ],
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_articles_are_appended_once_across_a_stop(
    deliver, monkeypatch, after_publishing
):
    noon = datetime(2025, 3, 4, 12)
    html = "<article><h2>vishing</h2></article>" * 2
    pages = [(number, 1, number, "daily", "/", 200, noon, html) for number in (1, 2)]
    with stopped(monkeypatch, after_publishing):
        deliver(news.follow_fraud_news, "news_pages", pages[:1])
    store = deliver(news.follow_fraud_news, "news_pages", pages[1:])
    assert store.read(news.LIVE_ARTICLES).count() == 4
    assert_same_rows(
        store.read(news.DAILY_COUNTS), [(noon.date(), "daily", "vishing", 4, 2)]
    )


def test_streamed_sample_pages_count_as_by_brute_force(
    spark, sample_dir, sample_articles
):
    pages = defaultdict(list)
    for page_id, *_, fraud_type, source, scraped_at in sample_articles:
        pages[scraped_at.date(), source, fraud_type].append(page_id)
    expected = [(*key, len(ids), len(set(ids))) for key, ids in pages.items()]
    assert_same_rows(queries.stream_fraud_news(spark, sample_dir), expected)


def test_a_late_workbook_that_sorts_first_replaces_its_month(spark, tmp_path):
    landing = tmp_path / "landing"
    location = str(tmp_path / "store")
    first = workbook(
        {
            "Data": [
                MONTHLY_HEADER,
                ["April-2023", 1, 1, 1],
                ["May-2023", 1, 0.008, 1],
                ["Total"],
            ]
        }
    )
    late = workbook({"Data": [MONTHLY_HEADER, ["April-2023", 1, 0.004, 1]]})
    for files in (
        {"1/b upi Monthly.xlsx": first},
        {"1/_a upi Monthly.xlsx": late, "1/c upi Monthly.xlsx": b""},
        {},
    ):
        figures.ingest_landing_folder(spark, write_files(landing, files), location)

    store = Store(spark, location)
    assert_same_rows(
        figures.read_live_master(store).select(
            "file_path", "volume_mn", "volume_mom_pct"
        ),
        [("1/_a upi Monthly.xlsx", 0.0, None), ("1/b upi Monthly.xlsx", 0.01, 100.0)],
    )
    assert (
        store.read(figures.REJECTED_SHEET_ROWS).count()
        == store.read(UNREADABLE_FILES).count()
        == 1
    )


def test_an_older_revision_does_not_revive_a_withdrawn_month(spark, deliver):
    def start(stream, location):
        return figures.upsert_revisions(
            stream, feed(spark, "monthly_figures", make_figure_rows([1, 2])), location
        )

    undated = (3, 1, None, datetime(2025, 1, 3), False, 1, 1, 1)
    deliver(
        start,
        "monthly_revisions",
        [(1, 1, month(0), datetime(2025, 1, 2), True, None, None, None), undated],
    )
    store = deliver(
        start,
        "monthly_revisions",
        [(2, 1, month(0), datetime(2025, 1, 1), False, 1, 1, 1), undated],
    )
    assert_same_rows(
        figures.read_live_figures(store).select("report_month"), [(month(1),)]
    )
    assert store.read(REJECTED_REVISIONS).count() == 1


def test_a_late_system_corrects_stored_shares(deliver):
    early = [(1, month(0), "NEFT", 1, 1), (1, None, "UPI", 1, 1)]
    late = [(1, month(0), "UPI", 3, 1), (1, month(0), "x", 1, 1)]
    deliver(figures.track_system_shares, "system_figures", early)
    store = deliver(figures.track_system_shares, "system_figures", late)
    panel = store.read(figures.LIVE_PANEL).select(
        "payment_system", "share_of_volume_pct", "volume_rank"
    )
    assert_same_rows(panel, [("UPI", 75.0, 1), ("NEFT", 25.0, 2)])
    reasons = store.read(figures.REJECTED_SYSTEM_ROWS).select("reject_reason")
    assert_same_rows(reasons, [("no_month",), ("unknown_system",)])


def test_a_late_month_withdraws_an_alert(spark, deliver):
    def start(stream, location):
        return anomalies.start_growth_alerts(
            stream, feed(spark, "known_events", []), location
        )

    rows = make_figure_rows([100, 109, 121, 132, 146, 160, 177, 195, 214])
    assert (
        deliver(start, "monthly_figures", rows[:7] + rows[8:])
        .read(anomalies.ALERTS)
        .count()
        == 1
    )
    assert deliver(start, "monthly_figures", rows[7:8]).read(anomalies.ALERTS).isEmpty()


def test_new_months_are_scored_with_the_model_fixed_on_history(spark, deliver):
    random, live_from = Random(8), month(20)
    rows = [
        row
        for market in range(5)
        for row in make_figure_rows(random.sample(range(50, 150), 30), market=market)
    ]
    rows += make_figure_rows([*range(1, 23), 0, 5], market=9)

    def start(stream, location):
        anomalies.ensure_scoring_model(
            feed(spark, "monthly_figures", history), location, live_from
        )
        return anomalies.score_new_months(stream, location)

    history = rows
    deliver(start, "monthly_figures", rows[1::2])
    history = []
    store = deliver(start, "monthly_figures", rows[::2])

    series = series_metrics(feed(spark, "monthly_figures", rows))
    features = anomaly_features(series).select(*MONTH_KEY, *FEATURES).collect()
    is_history = np.array([row.report_month < live_from for row in features])
    lengths = np.array(
        brute_force.mean_path_lengths(store.read(anomalies.FOREST).collect(), features)
    )
    scores = -(2 ** (-lengths / brute_force.average_path_length(is_history.sum())))
    threshold = np.percentile(scores[is_history], 15)
    expected = [
        (*row, score, score - threshold, "ANOMALY" if score < threshold else "NORMAL")
        for row, score in zip(features, scores)
        if row.report_month >= live_from
    ]
    assert_same_rows(store.read(anomalies.LIVE_SCORES), expected)
