"""Queries over raw workbooks, parsed sheets and CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paytide.jobs import cleaning, imports
from paytide.operators import indicator_sheets, monthly_sheets
from paytide.operators.series import FIGURE_COLUMNS, METRIC_COLUMNS, MONTH_KEY
from paytide.operators.shares import SHARE_COLUMNS
from paytide.session import create_scratch_folder
from paytide.sources import workbooks
from paytide.sources.feeds import feed_path, read_feed, read_feed_repartitioned


def scan_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List which landing files the cleaning job accepts, with their report type and precedence."""
    return cleaning.list_landing_files(spark, feed_path(data_dir, "workbook_files"))


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landing file into rows of cell text, with one error row per corrupt file."""
    return workbooks.parse_workbook_cells(
        read_feed_repartitioned(spark, data_dir, "workbook_files")
    )


def read_monthly_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse monthly statistics sheets into typed rows, with a rejection reason for each invalid row."""
    return monthly_sheets.read_monthly_sheets(read_feed(spark, data_dir, "sheet_rows"))


def extract_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows for the six payment systems from indicator sheets by matching their labels."""
    files_df = indicator_sheets.indicator_files(
        read_feed(spark, data_dir, "sheet_rows")
    )
    return indicator_sheets.extract_labelled_rows(files_df)


def report_overlap_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report months duplicated across overlapping workbooks, and which record deduplication keeps."""
    validated_df = monthly_sheets.validate_monthly_rows(
        read_feed(spark, data_dir, "sheet_rows")
    )
    return monthly_sheets.report_overlap_conflicts(
        monthly_sheets.filter_valid_rows(validated_df)
    )


def report_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each label's position by month, to detect layout changes that cause silent data loss."""
    return indicator_sheets.report_layout_drift(
        read_feed(spark, data_dir, "sheet_rows")
    )


def monthly_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save one cleaned series per market from parsed monthly workbooks."""
    store = cleaning.save_monthly_master(
        read_feed(spark, data_dir, "sheet_rows"), create_scratch_folder(spark, "clean")
    )
    return store.read(cleaning.MONTHLY_MASTER_CSV)


def payment_systems_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a cleaned panel of the six systems and their shares from parsed indicator workbooks."""
    store = cleaning.save_systems_master(
        read_feed(spark, data_dir, "sheet_rows"), create_scratch_folder(spark, "clean")
    )
    return store.read(cleaning.SYSTEMS_MASTER_CSV)


def clean_workbook_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save both master tables from raw workbooks, then read them back and return their union."""
    store = cleaning.clean_workbooks(
        spark,
        feed_path(data_dir, "workbook_files"),
        create_scratch_folder(spark, "clean"),
    )
    monthly_df = store.read(cleaning.MONTHLY_MASTER_CSV).withColumns(
        {"dataset": lit("monthly"), "payment_system": lit("UPI")}
    )
    systems_df = store.read(cleaning.SYSTEMS_MASTER_CSV).withColumn(
        "dataset", lit("systems")
    )
    return monthly_df.unionByName(systems_df, allowMissingColumns=True).select(
        "dataset",
        *MONTH_KEY,
        "payment_system",
        "month_label",
        *FIGURE_COLUMNS,
        *METRIC_COLUMNS,
        "financial_year",
        *SHARE_COLUMNS
    )


def read_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import monthly CSV exports and return the records that conform to the warehouse schema."""
    store = imports.import_monthly_csv(
        spark, feed_path(data_dir, "csv_files"), create_scratch_folder(spark, "import")
    )
    return store.read(imports.MONTHLY_RECORDS)


def read_news_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import news CSV files with varying columns and normalize their records to a common schema."""
    store = imports.import_news_csv(
        spark, feed_path(data_dir, "csv_files"), create_scratch_folder(spark, "import")
    )
    return store.read(imports.NEWS_RECORDS)
