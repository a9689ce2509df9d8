"""Import CSV exports, casting valid records to their types and quarantining invalid ones in raw form."""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession

from paytide.jobs.warehouse import load_warehouse
from paytide.schemas import MONTHLY_MASTER_COLUMNS, SYSTEMS_MASTER_COLUMNS
from paytide.sources.csv_files import (
    monthly_records,
    news_records,
    read_master,
    read_records,
)
from paytide.sources.landing import DEFAULT_MARKET, is_packed
from paytide.sources.store import Store, rejection

logger = logging.getLogger(__name__)

MONTHLY_RECORDS = "monthly_records"
NEWS_RECORDS = "news_records"


def import_monthly_csv(spark: SparkSession, input_path: str, output: str) -> Store:
    """Publish valid records from the monthly files in ``input_path``, and quarantine the rest."""
    return _publish_records(
        monthly_records(read_records(spark, input_path, "monthly")),
        MONTHLY_RECORDS,
        output,
    )


def import_news_csv(spark: SparkSession, input_path: str, output: str) -> Store:
    """Publish valid records from any news files in ``input_path``, and quarantine the rest."""
    return _publish_records(
        news_records(read_records(spark, input_path, "news")), NEWS_RECORDS, output
    )


def load_csv_masters(
    spark: SparkSession, monthly: str, systems: str, articles: str | None, location: str
) -> Store:
    """Load the warehouse from CSV master tables, and from news records if ``articles`` contains any.

    ``articles`` is a CSV file, a folder of CSV files or a packed table. Columns are matched by name, and
    master tables without a ``market_id`` use the default market. An invalid value rejects only its own
    record, which is quarantined with its source file and a reject reason.
    """
    news_df = None
    if articles is not None:
        folder, name = (
            (articles, "news")
            if is_packed(articles)
            else posixpath.split(articles.rstrip("/"))
        )
        records_df = read_records(spark, folder or ".", name)
        news_df = None if records_df.isEmpty() else news_records(records_df)
    monthly_df = read_master(
        spark, monthly, MONTHLY_MASTER_COLUMNS, {"market_id": DEFAULT_MARKET}
    )
    systems_df = read_master(
        spark, systems, SYSTEMS_MASTER_COLUMNS, {"market_id": DEFAULT_MARKET}
    )
    return load_warehouse(monthly_df, systems_df, news_df, location)


def _publish_records(records_df: DataFrame, table_name: str, output: str) -> Store:
    rejection_col = rejection("file_path", "record_no", "record", "reject_reason")
    validated_df = records_df.select("*", rejection_col).drop(
        "record_no", "record", "reject_reason"
    )
    store = Store(records_df.sparkSession, output)
    with store.revise() as txn:
        counts = txn.replace_checked(table_name, validated_df)
        txn.notes[table_name] = {
            "accepted": counts["rows"],
            "rejected": counts["rejected"],
        }
    logger.info("%s: %s", table_name, store.notes[table_name])
    return store
