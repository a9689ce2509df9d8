"""Queries that detect, select and export tables from PDF reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from paytide.jobs import report_tables as jobs
from paytide.jobs import wide_tables
from paytide.operators import report_tables
from paytide.session import create_scratch_folder
from paytide.sources.feeds import feed_path, read_feed


def detect_pdf_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows of each PDF report's ruled tables, falling back to text-aligned tables if it has none."""
    store = jobs.detect_pdf_tables(
        spark, feed_path(data_dir, "pdf_files"), create_scratch_folder(spark, "tables")
    )
    exploded_rows = posexplode("table_rows").alias("row_no", "cells")
    return store.read(jobs.REPORT_TABLES).select("*", exploded_rows).drop("table_rows")


def normalize_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each report's usable tables by table name and return the cells with their column headers."""
    tables_df = read_feed(spark, data_dir, "report_tables")
    output_dir = create_scratch_folder(spark, "tables")
    return jobs.read_exported_cells(jobs.export_tables(tables_df, output_dir))


def export_wide_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each usable table to a separate CSV file and read the records back."""
    tables_df = read_feed(spark, data_dir, "report_tables")
    output_dir = create_scratch_folder(spark, "tables")
    return wide_tables.read_wide_records(
        wide_tables.export_wide_tables(tables_df, output_dir)
    )


def extractor_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit which extractor each report uses, how many tables were skipped, and which reports yield no tables."""
    sizes_df = report_tables.table_sizes(read_feed(spark, data_dir, "report_tables"))
    return report_tables.extractor_fallback_audit(sizes_df)


def report_tables_to_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract monthly statistics from PDF tables by matching headers, using the same types as workbook rows."""
    return report_tables.report_tables_to_series(
        report_tables.select_usable_tables(read_feed(spark, data_dir, "report_tables"))
    )
