"""Tests for warehouse loading, publishing and the full refresh."""

from datetime import date

import pytest
from pyspark import TaskContext

from paytide.jobs import publishing, refresh, warehouse
from paytide.operators.constraints import (
    References,
    Unique,
    count_violations,
    fits_declared_types,
    max_length,
    not_null,
)
from paytide.plans.catalog import sql_definitions
from paytide.plans.warehouse import queries
from paytide.sources.store import Store
from tests.support.awkward import make_edge_case_feeds
from tests.support.builders import (
    MONTHLY_HEADER,
    feed,
    make_figure_rows,
    make_dataframe,
    month,
    workbook,
    write_feed,
    write_files,
)
from tests.support.compare import assert_same_rows, column, run_sql

ARTICLE = (1, "Made-up phishing story", "4 May 2023", "/a", "daily", None, None)
IN_RANGE_FILTER = """
    WHERE greatest(abs(volume_mom_pct), abs(value_mom_pct), abs(volume_yoy_pct), 0) < 1e6
        AND coalesce(abs(avg_txn_value_rs), 0) < 1e8"""


def load(spark, location, monthly_rows, system_rows=(), articles=None):
    news_df = None if articles is None else feed(spark, "news_articles", articles)
    figure_dfs = feed(spark, "monthly_figures", monthly_rows), feed(
        spark, "system_figures", system_rows
    )
    return warehouse.load_feeds(*figure_dfs, news_df, str(location))


def test_counts_violations_for_each_constraint_type(spark):
    rows = [
        (1, "a", 9999.99),
        (1, "abc", 9999.996),
        (7, None, float("nan")),
        (None, "a", None),
        (None, "a", None),
    ]
    rules = [
        not_null("named", "name"),
        max_length("short", "name", 2),
        fits_declared_types("small", "share decimal(6,2)", "share"),
        Unique("once", ["date_id"]),
        References("known", "date_id", make_dataframe(spark, [(1,)], "date_id int")),
    ]
    counts_df = count_violations(
        "t",
        make_dataframe(spark, rows, "date_id int, name string, share double"),
        rules,
    )
    assert_same_rows(counts_df, [("t", rule.name, 5, 1) for rule in rules])


def test_invalid_rows_are_quarantined_with_reject_reason(spark, tmp_path):
    system_rows = [
        (1, None, "UPI", 1, 1),
        (1, month(0), "upi", 1, 1),
        (1, month(0), "UPI", 101, 1),
        (1, month(0), "NEFT", -99, 1),
        (1, month(0), "IMPS", -1, 1),
    ]
    articles = [
        ARTICLE,
        (2, None, *ARTICLE[2:]),
        (3, "", None, None, "x" * 51, None, None),
    ]
    store = load(
        spark,
        tmp_path,
        make_figure_rows([0.01, 100.01, 0.01], [100, 100, 100_000]),
        system_rows,
        articles,
    )

    reasons_by_fact = {
        warehouse.MONTHLY_FACT: ["growth_too_large", "ticket_too_large"],
        warehouse.SYSTEMS_FACT: ["no_date_key", "no_system_key", "share_too_large"],
        warehouse.NEWS_FACT: ["no_headline", "source_too_long"],
    }
    for fact, expected in reasons_by_fact.items():
        assert (
            sorted(row.reject_reason for row in store.read_rejected(fact).collect())
            == expected
        )
    assert store.notes[warehouse.SYSTEMS_FACT] == {
        "rows": 2,
        "rejected": 3,
        "no_date_key": 1,
    }
    assert (
        store.read(warehouse.SYSTEMS_FACT)
        .dropna(subset="created_at")
        .select("id")
        .distinct()
        .count()
        == 2
    )


def test_unique_key_violation_leaves_warehouse_unchanged(spark, tmp_path):
    counts_before = warehouse.table_row_counts(
        load(spark, tmp_path, make_figure_rows([1, 2]))
    ).collect()
    with pytest.raises(
        warehouse.ConstraintViolation, match="fact_upi_monthly.key_unique: 3"
    ):
        load(spark, tmp_path, make_figure_rows([1, 2, 3]) * 2)
    assert_same_rows(
        warehouse.table_row_counts(Store(spark, str(tmp_path))), counts_before
    )


def test_null_article_id_is_quarantined_and_duplicate_id_raises(spark, tmp_path):
    store = load(spark, tmp_path, [], articles=[ARTICLE, (None, *ARTICLE[1:])])
    assert_same_rows(
        warehouse.count_rejected_rows(store),
        [(warehouse.NEWS_FACT, "no_article_id", 1)],
    )
    with pytest.raises(
        warehouse.ConstraintViolation, match="fact_news_sentiment.key_unique: 1"
    ):
        load(spark, tmp_path, [], articles=[ARTICLE] * 2)


def test_foreign_key_violation_raises(spark, tmp_path):
    with pytest.raises(warehouse.ConstraintViolation, match="date_id_known: 1"):
        warehouse.validate_fact_keys(
            load(spark, tmp_path, make_figure_rows([1, 2])),
            warehouse.MONTHLY_FACT,
            {"date_id": {1}},
        )


def test_task_retries_do_not_double_count(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    feeds = make_edge_case_feeds()
    input_dfs = [
        feed(spark, name, feeds[name])
        for name in ("monthly_figures", "system_figures", "news_articles")
    ]
    baseline_store = warehouse.load_feeds(*input_dfs, str(tmp_path / "steady"))
    flaky_dfs = (df.coalesce(1).mapInArrow(fail_once, df.schema) for df in input_dfs)
    retried_store = warehouse.load_feeds(*flaky_dfs, str(tmp_path / "retried"))

    assert retried_store.notes == baseline_store.notes
    assert_same_rows(
        warehouse.read_drill_across(retried_store),
        warehouse.read_drill_across(baseline_store),
    )


def test_load_without_news_remaps_date_keys_of_stored_news(spark, tmp_path):
    first_store = load(spark, tmp_path, make_figure_rows([1, 2]), articles=[ARTICLE])
    second_store = load(
        spark, tmp_path, [(1, date(2020, 1, 1), 1, 1, 1), *make_figure_rows([1, 2])]
    )
    assert [
        store.read(warehouse.NEWS_FACT).first().date_id
        for store in (first_store, second_store)
    ] == [2, 3]
    assert second_store.read(warehouse.MONTHLY_FACT).count() == 3


def test_published_analyses_match_sql_over_stored_facts(spark, mixed_dir):
    in_range_sql = (
        f"SELECT * FROM ({sql_definitions()['series_metrics']}) {IN_RANGE_FILTER}"
    )
    definitions = sql_definitions(series_metrics=in_range_sql)
    totals_sql = " UNION ALL ".join(
        f"SELECT '{name}', count(*), count(DISTINCT market_id), sum(({analysis.check_value})::DECIMAL(28, 2))"
        f" FROM ({definitions[name]})"
        for name, analysis in publishing.ANALYSES.items()
    )
    assert_same_rows(
        queries.publish_analyses(spark, mixed_dir), run_sql(mixed_dir, totals_sql)[1]
    )


def test_range_partitioned_reads_keep_edge_case_rows_and_market_order(spark, tmp_path):
    feeds = make_edge_case_feeds()
    store = load(spark, tmp_path, feeds["monthly_figures"], feeds["system_figures"])
    readers = {
        warehouse.MONTHLY_FACT: warehouse.read_series,
        warehouse.SYSTEMS_FACT: warehouse.read_panel,
    }
    for fact, read_fact in readers.items():
        fact_df = store.read(fact)
        with store.revise() as txn:
            txn.replace(
                fact, fact_df.union(fact_df.replace(1, None, ["market_id", "date_id"]))
            )
        sorted_rows = (
            read_fact(store, ranged=True).sortWithinPartitions("market_id").collect()
        )
        assert_same_rows(sorted_rows, read_fact(store))
        assert [row.market_id for row in sorted_rows] == column(
            read_fact(store), "market_id", "market_id"
        )


def test_full_refresh_quarantines_figures_that_overflow_warehouse_types(
    spark, tmp_path
):
    monthly_rows = [
        ["May-2024", 1, 9999999999.99, 1],
        ["June-2024", 1, 1e10, 1],
        ["July-2024", 2**31, 1, 1],
    ]
    landing_dir = write_files(
        tmp_path / "landing",
        {"upi_Monthly.xlsx": workbook({"Data": [MONTHLY_HEADER, *monthly_rows]})},
    )
    pages_path = write_feed(tmp_path / "pages.parquet", "news_pages", [])

    refresh.full_refresh(spark, landing_dir, pages_path, str(tmp_path / "out"))

    store = Store(spark, str(tmp_path / "out" / refresh.LOAD))
    assert_same_rows(
        warehouse.count_rejected_rows(store),
        [(warehouse.MONTHLY_FACT, "figure_too_large", 2)],
    )
    assert_same_rows(
        warehouse.read_series(store).select("report_month"), [(date(2024, 5, 1),)]
    )
