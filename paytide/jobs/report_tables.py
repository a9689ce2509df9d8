"""Detect tables in PDF reports and export their cells as CSV.

Partitioning by table would create millions of small files. Tables are instead hash-partitioned by
name into shards of bounded size, so a lookup by name reads a single shard.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, crc32, lit, pmod

from paytide.operators import report_tables
from paytide.operators.pdf_tables import find_tables, table_audit
from paytide.session import run_concurrently, stage
from paytide.sources.pdfs import read_pdf_pages
from paytide.sources.store import Snapshot, Store

logger = logging.getLogger(__name__)

REPORT_TABLES = "report_tables"
PROBLEM_FILES = "problem_files"
TABLE_CELLS = "table_cells"
FILES_WITHOUT_TABLES = "files_without_tables"


def detect_pdf_tables(spark: SparkSession, reports_path: str, output: str) -> Store:
    """Publish the tables found in a directory or packed table of ``*.pdf`` files, using the ``report_tables`` schema.

    Files that are corrupt or yield no tables are listed in ``problem_files``, with counts in the store metadata.
    """
    pages_df = stage(read_pdf_pages(spark, reports_path))
    if pages_df.isEmpty():
        logger.warning("No PDF files in %s.", reports_path)
    problem_counts = [
        count_if(col("problem") == name).alias(name)
        for name in ("damaged", "no_tables")
    ]
    store = Store(spark, output)
    with store.revise() as txn:
        txn.replace(REPORT_TABLES, find_tables(pages_df))
        problems_df = table_audit(pages_df, txn.read(REPORT_TABLES))
        txn.notes[PROBLEM_FILES] = txn.replace(
            PROBLEM_FILES, problems_df, measures=problem_counts
        )
    logger.info("%s: %s", PROBLEM_FILES, store.notes[PROBLEM_FILES])
    return store


def export_tables(
    tables: DataFrame, output: str, tables_per_shard: int = 100_000
) -> Store:
    """Publish the cells of each report's usable tables, and list the reports that have none."""
    observation = Observation()
    sizes_df = stage(
        report_tables.table_sizes(tables).observe(
            observation, count("*").alias("tables")
        )
    )
    shards = max(
        tables.sparkSession.sparkContext.defaultParallelism,
        observation.get["tables"] // tables_per_shard,
    )
    usable_df = report_tables.select_usable_tables(tables, sizes_df).withColumn(
        "shard", _shard_id(col("table_name"), shards)
    )
    cells_df = report_tables.promote_table_headers(usable_df.hint("rebalance", "shard"))
    audit_df = report_tables.extractor_fallback_audit(sizes_df)
    no_tables_df = audit_df.filter(col("chosen") == report_tables.NO_EXTRACTOR).select(
        "source_file", "skipped_tables"
    )
    store = Store(tables.sparkSession, output)
    with store.revise(shards=shards) as txn:
        _, no_tables_metrics = run_concurrently(
            store.spark,
            [
                partial(
                    txn.replace, TABLE_CELLS, cells_df, "csv", partition_by=["shard"]
                ),
                partial(txn.replace, FILES_WITHOUT_TABLES, no_tables_df),
            ],
        )
    if no_tables_metrics["rows"]:
        logger.warning(
            "%d reports yield no table; see %s.",
            no_tables_metrics["rows"],
            FILES_WITHOUT_TABLES,
        )
    return store


def read_exported_cells(snapshot: Snapshot, table_name: str | None = None) -> DataFrame:
    """Read the exported cells, optionally filtered to a single table."""
    cells_df = snapshot.read(TABLE_CELLS)
    if table_name is not None:
        shard = _shard_id(lit(table_name), snapshot.notes["shards"])
        cells_df = cells_df.filter(
            (col("shard") == shard) & (col("table_name") == table_name)
        )
    return cells_df.drop("shard")


def _shard_id(table_name: Column, shards: int) -> Column:
    return pmod(crc32(table_name), lit(shards))
