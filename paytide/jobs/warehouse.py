"""Load and read the star schema.

A load writes new dimension and fact tables, validates their keys, and then commits them
atomically. Invalid fact rows are quarantined with a reject reason and never fail the load.
"""

import logging
from collections import Counter
from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, when
from pyspark.sql.types import StructType

from paytide.operators import star
from paytide.operators.constraints import not_null
from paytide.operators.news import with_fraud_type
from paytide.operators.series import repartition_by_market_range, series_metrics
from paytide.operators.shares import with_shares
from paytide.schemas import WAREHOUSE_SCHEMAS
from paytide.session import literal_table, run_concurrently
from paytide.sources.store import Transaction, Snapshot, Store, rejection

logger = logging.getLogger(__name__)

DATES, SYSTEMS = "dim_date", "dim_payment_system"
MONTHLY_FACT, SYSTEMS_FACT, NEWS_FACT = FACTS = (
    "fact_upi_monthly",
    "fact_payment_systems",
    "fact_news_sentiment",
)

_FACT_KEYS = {
    MONTHLY_FACT: ("market_id", "date_id"),
    SYSTEMS_FACT: ("market_id", "date_id", "system_id"),
    NEWS_FACT: ("article_id",),
}
_DIMENSION_KEYS = {DATES: "date_id", SYSTEMS: "system_id"}


class ConstraintViolation(ValueError):
    """Raised when a load violates a primary or foreign key constraint. Nothing is published."""


def load_feeds(
    monthly_figures: DataFrame,
    system_figures: DataFrame,
    news_articles: DataFrame | None,
    location: str,
    facts: Collection[str] = FACTS,
) -> Store:
    """Derive growth metrics, shares and fraud types from typed feeds and load them into the warehouse."""
    articles = None if news_articles is None else with_fraud_type(news_articles)
    return load_warehouse(
        series_metrics(monthly_figures),
        with_shares(system_figures),
        articles,
        location,
        facts,
    )


def load_warehouse(
    series: DataFrame,
    panel: DataFrame,
    articles: DataFrame | None,
    location: str,
    facts: Collection[str] = FACTS,
) -> Store:
    """Overwrite the dimensions and the selected fact tables from the two master tables and tagged articles.

    Surrogate date keys shift when a month is added. An existing fact table that is not reloaded, such as
    the news fact when ``articles`` is None, therefore keeps its rows and is remapped to the new date keys.
    """
    spark = series.sparkSession
    store = Store(spark, location)
    with store.revise() as txn:
        dimensions = {
            DATES: star.dim_date(series, panel),
            SYSTEMS: star.dim_payment_system(spark),
        }
        dimension_keys = dict(
            run_concurrently(
                spark,
                [partial(_write_dimension, txn, *item) for item in dimensions.items()],
            )
        )
        dates_df = txn.read(DATES)
        systems_df = txn.read(SYSTEMS)
        validators = {
            MONTHLY_FACT: partial(star.check_monthly_rows, series, dates_df),
            SYSTEMS_FACT: partial(star.check_system_rows, panel, dates_df, systems_df),
        }
        if articles is not None:
            validators[NEWS_FACT] = partial(star.check_news_rows, articles, dates_df)

        def load_fact(fact: str) -> tuple[int, int]:
            if fact in facts and fact in validators:
                _write_fact(txn, fact, validators[fact]())
            elif fact in store:
                _remap_date_keys(store, txn, fact)
            else:
                logger.info("%s has no input and is created empty.", fact)
                txn.create(
                    fact,
                    StructType.fromDDL(
                        f"id bigint, {WAREHOUSE_SCHEMAS[fact]}, created_at timestamp_ntz"
                    ),
                )
                return 0, 0
            return validate_fact_keys(txn, fact, dimension_keys)

        fact_counts = dict(
            zip(
                FACTS,
                run_concurrently(spark, [partial(load_fact, fact) for fact in FACTS]),
            )
        )
        month_count = len(dimension_keys["date_id"])
        txn.notes["read_back"] = {
            DATES: (month_count, month_count),
            SYSTEMS: (len(dimension_keys["system_id"]), None),
            **fact_counts,
        }
    return store


def validate_fact_keys(
    warehouse: Snapshot, fact: str, dimension_keys: Mapping[str, set[int]]
) -> tuple[int, int]:
    """Validate a fact table's keys in one scan and return its row count and distinct date key count.

    Raises ``ConstraintViolation`` for null or duplicate primary keys, or for non-null foreign keys missing
    from ``dimension_keys``. Collects one row per month and payment system to the driver.
    """
    fact_df = warehouse.read(fact)
    primary_key = _FACT_KEYS[fact]
    foreign_keys = [name for name in dimension_keys if name in fact_df.columns]
    rows_per_key = col("copies")
    has_null_key = not_null("key", *primary_key).broken
    key_counts_df = fact_df.groupBy(*primary_key).agg(
        F.count("*").alias("copies"),
        *(F.min(name).alias(f"_{name}") for name in foreign_keys),
    )
    totals_df = key_counts_df.groupBy(
        *(col(f"_{name}").alias(name) for name in foreign_keys)
    ).agg(
        F.sum(rows_per_key).alias("rows"),
        F.sum(when(has_null_key, rows_per_key).otherwise(0)).alias("key_not_null"),
        F.sum(when(has_null_key, 0).otherwise(rows_per_key - 1)).alias("key_unique"),
    )
    groups = totals_df.collect()
    violations = Counter()
    for group in groups:
        violations.update(key_not_null=group.key_not_null, key_unique=group.key_unique)
        violations.update(
            {
                f"{name}_known": group.rows
                for name in foreign_keys
                if group[name] not in {None, *dimension_keys[name]}
            }
        )
    if violations.total():
        raise ConstraintViolation(
            "; ".join(
                f"{fact}.{rule}: {count} rows" for rule, count in (+violations).items()
            )
        )
    return sum(group.rows for group in groups), len(
        {group.date_id for group in groups} - {None}
    )


def table_row_counts(warehouse: Snapshot) -> DataFrame:
    """Return the row, rejected row and distinct date key counts recorded for each table at load time."""
    counts = [
        (name, row_count, warehouse.notes.get(name, {}).get("rejected", 0), date_count)
        for name, (row_count, date_count) in warehouse.notes["read_back"].items()
    ]
    schema = (
        "table_name string, row_count bigint, rejected_count bigint, date_count bigint"
    )
    return literal_table(warehouse.spark, counts, schema)


def read_unioned_facts(warehouse: Snapshot) -> DataFrame:
    """Union the three fact tables, adding the source ``table_name`` and the date key's ``report_month``."""
    fact_dfs = (
        warehouse.read(fact).withColumn("table_name", lit(fact)) for fact in FACTS
    )
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), fact_dfs
    )
    key_cols = ["table_name", "market_id", "date_id", "report_month", "system_id"]
    measure_cols = unioned_df.drop(
        *key_cols, "id", "created_at", "article_id", "article_month"
    ).columns
    dates_df = broadcast(warehouse.read(DATES).select("date_id", "report_month"))
    return unioned_df.join(dates_df, "date_id", "left").select(*key_cols, *measure_cols)


def count_rejected_rows(warehouse: Snapshot) -> DataFrame:
    """Count the quarantined rows of each loaded fact table by the first validation rule they failed."""
    rejected_dfs = (
        warehouse.read_rejected(fact).select(
            lit(fact).alias("table_name"), "reject_reason"
        )
        for fact in FACTS
        if fact in warehouse.notes
    )
    return (
        reduce(DataFrame.union, rejected_dfs)
        .groupBy("table_name", "reject_reason")
        .agg(F.count("*").alias("row_count"))
    )


def read_series(warehouse: Snapshot, ranged: bool = False) -> DataFrame:
    """Read the monthly fact joined to the date dimension, range-partitioned by market if ``ranged``."""
    return star.join_fact_date(
        _read_fact(warehouse, MONTHLY_FACT, ranged), warehouse.read(DATES)
    )


def read_panel(warehouse: Snapshot, ranged: bool = False) -> DataFrame:
    """Read the payment-system fact joined to both dimensions, range-partitioned by market if ``ranged``."""
    return star.join_star(
        _read_fact(warehouse, SYSTEMS_FACT, ranged),
        *map(warehouse.read, (DATES, SYSTEMS)),
    )


def read_drill_across(warehouse: Snapshot) -> DataFrame:
    """Join all five tables into one denormalized table at the grain of the payment-system fact."""
    return star.drill_across(
        *map(warehouse.read, (SYSTEMS_FACT, MONTHLY_FACT, NEWS_FACT, DATES, SYSTEMS))
    )


def _read_fact(warehouse: Snapshot, fact: str, ranged: bool) -> DataFrame:
    """Read a fact table, range-partitioned by market if ``ranged``.

    Repartition before any joins: Spark evaluates the upstream plan twice, first to sample the range bounds.
    """
    return (
        repartition_by_market_range(warehouse.read(fact))
        if ranged
        else warehouse.read(fact)
    )


def _write_dimension(
    draft: Transaction, name: str, rows: DataFrame
) -> tuple[str, set[int]]:
    """Write a dimension table and return its key column name and the persisted key values."""
    draft.replace(name, rows)
    key_col = _DIMENSION_KEYS[name]
    return key_col, {value for (value,) in draft.read(name).select(key_col).collect()}


def _write_fact(draft: Transaction, fact: str, checked_df: DataFrame) -> None:
    missing_date_count = count_if(
        col("rejection.reject_reason") == "no_date_key"
    ).alias("no_date_key")
    draft.notes[fact] = draft.replace_checked(
        fact,
        star.conform_to_fact(checked_df, fact, rejection(*checked_df.columns)),
        [missing_date_count],
    )
    logger.info("%s: %s", fact, draft.notes[fact])


def _remap_date_keys(
    previous_snapshot: Snapshot, draft: Transaction, fact: str
) -> None:
    """Remap the date keys of a fact table that is not being reloaded to the new date dimension."""
    logger.info("%s has no input and keeps its rows.", fact)
    fact_df = previous_snapshot.read(fact)
    if fact == NEWS_FACT:
        remapped_df = star.lookup_date_key(
            fact_df.drop("date_id"), draft.read(DATES), "article_month"
        )
    else:
        previous_dates_df = broadcast(
            previous_snapshot.read(DATES).select("date_id", "report_month")
        )
        remapped_df = star.lookup_date_key(
            fact_df.join(previous_dates_df, "date_id").drop("date_id"),
            draft.read(DATES),
        )
    draft.replace(fact, remapped_df.select(*fact_df.columns))
