"""Warehouse star schema: two dimension tables, three fact tables, and the joins that query them.

Dimensions are always broadcast: one has six rows and the other has one row per calendar month.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    nanvl,
    row_number,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from paytide.functions.fiscal import calendar_attributes
from paytide.functions.fraud import NOT_FRAUD
from paytide.functions.systems import PAYMENT_SYSTEMS
from paytide.operators.constraints import (
    RowRule,
    fits_declared_types,
    max_length,
    not_null,
    reject_reason,
)
from paytide.operators.news import with_article_month
from paytide.operators.series import FIGURE_COLUMNS, GROWTH_COLUMNS, METRIC_COLUMNS
from paytide.operators.shares import SHARE_COLUMNS
from paytide.schemas import WAREHOUSE_SCHEMAS
from paytide.session import literal_table

MAX_LABEL_LENGTH = 50

_ARTICLE_COLUMNS = """
    article_id bigint, headline string, date_text string, fraud_type string, source string,
    article_url string, scraped_at timestamp_ntz, file_path string, record string, reject_reason string"""
# Composite source keys for articles without an id: a card on a page, or a record in a file.
_ARTICLE_SOURCE_KEYS = (("page_id", "card_no"), ("file_path", "record_no"))


def conform_to_schema(
    df: DataFrame, schema: str, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and cast the schema's columns. NaN and failed casts become null; missing columns use ``defaults``."""
    input_cols = set(df.columns)

    def conform_field(field: StructField) -> Column:
        source = (
            col(field.name)
            if field.name in input_cols
            else lit((defaults or {}).get(field.name))
        )
        value = source.try_cast(field.dataType)
        return (
            nanvl(value, lit(None)) if field.dataType == DoubleType() else value
        ).alias(field.name)

    return df.select(*map(conform_field, StructType.fromDDL(schema)))


def dim_date(*feeds: DataFrame) -> DataFrame:
    """Build the date dimension from the months in any feed, keyed in date order. Gaps are not filled."""
    months = (
        reduce(DataFrame.union, (feed.select("report_month") for feed in feeds))
        .dropna()
        .distinct()
    )
    keyed = months.withColumns(
        {
            "date_id": row_number().over(Window.orderBy("report_month")),
            **calendar_attributes(col("report_month")),
        }
    )
    return conform_to_schema(keyed, WAREHOUSE_SCHEMAS["dim_date"])


def dim_payment_system(spark: SparkSession) -> DataFrame:
    """Build the payment system dimension from the six tracked systems."""
    return literal_table(
        spark, PAYMENT_SYSTEMS, WAREHOUSE_SCHEMAS["dim_payment_system"]
    )


def lookup_date_key(
    df: DataFrame, dates: DataFrame, month_col: str = "report_month"
) -> DataFrame:
    """Add the ``date_id`` of each row's month, or null if the month is not in the date dimension."""
    return df.join(
        broadcast(dates.select("date_id", col("report_month").alias(month_col))),
        month_col,
        "left",
    )


def check_monthly_rows(series: DataFrame, dates: DataFrame) -> DataFrame:
    """Look up date keys for a series and set ``reject_reason`` on rows that fail validation."""
    schema = WAREHOUSE_SCHEMAS["fact_upi_monthly"]
    rules = [
        not_null("no_market", "market_id"),
        not_null("no_date_key", "date_id"),
        fits_declared_types("figure_too_large", schema, *FIGURE_COLUMNS),
        fits_declared_types("growth_too_large", schema, *GROWTH_COLUMNS),
        fits_declared_types("ticket_too_large", schema, "avg_txn_value_rs"),
    ]
    return _with_reject_reason(lookup_date_key(series, dates), rules)


def check_system_rows(
    panel: DataFrame, dates: DataFrame, systems: DataFrame
) -> DataFrame:
    """Look up date and system keys for a panel and set ``reject_reason`` on rows that fail validation."""
    schema = WAREHOUSE_SCHEMAS["fact_payment_systems"]
    rules = [
        not_null("no_market", "market_id"),
        not_null("no_date_key", "date_id"),
        not_null("no_system_key", "system_id"),
        fits_declared_types("figure_too_large", schema, "volume_mn", "value_cr"),
        fits_declared_types("share_too_large", schema, *SHARE_COLUMNS),
    ]
    system_keys = systems.select(
        "system_id", col("system_name").alias("payment_system")
    )
    keyed = lookup_date_key(panel, dates).join(
        broadcast(system_keys), "payment_system", "left"
    )
    return _with_reject_reason(keyed, rules)


def check_news_rows(articles: DataFrame, dates: DataFrame) -> DataFrame:
    """Conform tagged articles of any schema, look up date keys and set ``reject_reason`` on invalid rows.

    An article with an unknown month is still stored, with a null date key. If the ``article_id`` column
    is missing, it is derived from a hash of the source key, which is stable across loads.
    """
    rules = [
        not_null("no_article_id", "article_id"),
        not_null("no_headline", "headline"),
        not_null("no_fraud_type", "fraud_type"),
        max_length("source_too_long", "source", MAX_LABEL_LENGTH),
        max_length("fraud_type_too_long", "fraud_type", MAX_LABEL_LENGTH),
    ]
    renamed = articles.withColumnsRenamed({"url": "article_url", "date": "date_text"})
    for source_key in _ARTICLE_SOURCE_KEYS:
        if "article_id" not in renamed.columns and set(source_key) <= set(
            renamed.columns
        ):
            renamed = renamed.withColumn("article_id", xxhash64(*source_key))
    dated = with_article_month(
        conform_to_schema(renamed, _ARTICLE_COLUMNS, {"fraud_type": NOT_FRAUD})
    )
    return _with_reject_reason(lookup_date_key(dated, dates, "article_month"), rules)


def conform_to_fact(
    validated: DataFrame, fact_name: str, *extra_cols: Column
) -> DataFrame:
    """Cast validated rows to a fact table's schema. Values in rejected rows that fail the cast become null."""
    fact_cols = (
        col(field.name).try_cast(field.dataType)
        for field in StructType.fromDDL(WAREHOUSE_SCHEMAS[fact_name])
    )
    return with_row_ids(
        validated.select(*fact_cols, localtimestamp().alias("created_at"), *extra_cols)
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Prepend a unique ``id`` column. Ids are not consecutive, which avoids counting rows across partitions."""
    return df.select((monotonically_increasing_id() + 1).alias("id"), "*")


def join_fact_date(monthly_fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Join the monthly fact to the date dimension, returning a series with its stored metrics."""
    return monthly_fact.join(broadcast(dates), "date_id").select(
        "market_id",
        "report_month",
        *FIGURE_COLUMNS,
        *(col(name).cast("double") for name in METRIC_COLUMNS),
        "financial_year",
    )


def join_star(
    systems_fact: DataFrame, dates: DataFrame, systems: DataFrame
) -> DataFrame:
    """Join the payment-system fact to its dimensions, returning a panel with its stored shares."""
    return _join_dimensions(systems_fact, dates, systems).select(
        "market_id",
        "report_month",
        col("system_name").alias("payment_system"),
        "volume_mn",
        "value_cr",
        *(col(name).cast("double") for name in SHARE_COLUMNS),
    )


def drill_across(
    systems_fact: DataFrame,
    monthly_fact: DataFrame,
    news_fact: DataFrame,
    dates: DataFrame,
    systems: DataFrame,
) -> DataFrame:
    """Enrich each payment-system fact row with its market's monthly fact and the month's fraud article count."""
    upi = monthly_fact.select(
        "market_id",
        "date_id",
        "banks_live",
        col("volume_mom_pct").alias("upi_volume_mom_pct"),
    )
    fraud_by_month = (
        news_fact.filter(col("fraud_type") != NOT_FRAUD).groupBy("date_id").count()
    )
    return (
        _join_dimensions(
            systems_fact.join(upi, ["market_id", "date_id"], "left"), dates, systems
        )
        .join(broadcast(fraud_by_month), "date_id", "left")
        .select(
            "market_id",
            "report_month",
            "financial_year",
            "quarter",
            "system_name",
            "system_category",
            "volume_mn",
            "value_cr",
            "share_of_volume_pct",
            "banks_live",
            "upi_volume_mom_pct",
            coalesce("count", lit(0)).alias("fraud_articles"),
        )
    )


def _with_reject_reason(df: DataFrame, rules: list[RowRule]) -> DataFrame:
    """Set ``reject_reason`` from ``rules``. A reason already set by the reader takes precedence."""
    existing_reason_cols = [name for name in df.columns if name == "reject_reason"]
    return df.withColumn(
        "reject_reason", coalesce(*existing_reason_cols, reject_reason(rules))
    )


def _join_dimensions(
    systems_fact: DataFrame, dates: DataFrame, systems: DataFrame
) -> DataFrame:
    return systems_fact.join(broadcast(dates), "date_id").join(
        broadcast(systems), "system_id"
    )
