"""Clean a landing folder of workbooks into the monthly and payment-system master tables.

Master tables are written as Parquet for downstream jobs and as CSV for manual review. The typed source
rows are stored alongside them for file-level lineage, as are rejected records with their reject reasons.
If a run produces no rows for a master table, the previous version is retained.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, isnull, size, sort_array

from paytide.functions.file_names import REPORT_PATTERNS, is_report_file
from paytide.operators import indicator_sheets, monthly_sheets
from paytide.operators.indicator_sheets import IndicatorLayout
from paytide.session import run_concurrently, stage
from paytide.sources.landing import read_landing, read_reports, scan_report_files
from paytide.sources.store import Transaction, Store, rejection
from paytide.sources.workbooks import parse_workbook_cells

logger = logging.getLogger(__name__)

MONTHLY_MASTER = "monthly_master"
SYSTEMS_MASTER = "payment_systems_master"
MONTHLY_MASTER_CSV = f"{MONTHLY_MASTER}_csv"
SYSTEMS_MASTER_CSV = f"{SYSTEMS_MASTER}_csv"
UNREADABLE_FILES = "unreadable_files"
MONTHLY_ROWS = "monthly_sheet_rows"
INDICATOR_FILES = "indicator_files"


def list_landing_files(
    spark: SparkSession, landing: str, market_level: int | None = None
) -> DataFrame:
    """List and classify the files in a landing folder, logging a warning for each report type with no files."""
    files_df = read_landing(spark, landing, market_level)
    counts = files_df.agg(
        *(count_if(is_report_file(col("file_path"), kind)) for kind in REPORT_PATTERNS)
    ).first()
    for (kind, patterns), count in zip(REPORT_PATTERNS.items(), counts):
        if not count:
            logger.warning(
                "No %s reports in %s: no name matches %s.",
                kind,
                landing,
                " or ".join(patterns),
            )
    return scan_report_files(files_df)


def clean_workbooks(
    spark: SparkSession,
    landing: str,
    output: str,
    layout: IndicatorLayout = IndicatorLayout(),
    market_level: int | None = None,
) -> Store:
    """Parse the reports in ``landing`` once, and publish both master tables to ``output``."""
    cells_df = parse_workbook_cells(read_reports(spark, landing, market_level))
    parsed_df = stage(
        cells_df.filter("error IS NOT NULL OR sheet_index = 0 OR is_active")
    )
    grid = parsed_df.filter(isnull("error"))
    store = Store(spark, output)
    with store.revise() as draft:
        run_concurrently(
            spark,
            [
                partial(draft.replace, UNREADABLE_FILES, unreadable_files(parsed_df)),
                partial(_write_monthly_master, draft, grid),
                partial(_write_systems_master, draft, grid, layout),
            ],
        )
    return store


def save_monthly_master(grid: DataFrame, output: str) -> Store:
    """Publish the monthly master table from already parsed workbook cells."""
    store = Store(grid.sparkSession, output)
    with store.revise() as draft:
        _write_monthly_master(draft, grid)
    return store


def save_systems_master(
    grid: DataFrame, output: str, layout: IndicatorLayout = IndicatorLayout()
) -> Store:
    """Publish the payment-system master table from already parsed workbook cells."""
    store = Store(grid.sparkSession, output)
    with store.revise() as draft:
        _write_systems_master(draft, grid, layout)
    return store


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that ``parse_workbook_cells`` could not parse, with their reject reasons."""
    return parsed_df.dropna(subset="error").select(
        "file_path", "market_id", col("error").alias("reject_reason")
    )


def _write_monthly_master(draft: Transaction, grid: DataFrame) -> None:
    validated_df = monthly_sheets.validate_monthly_rows(grid)
    _write_master(
        draft, MONTHLY_ROWS, validated_df, MONTHLY_MASTER, monthly_sheets.monthly_master
    )


def _write_systems_master(
    draft: Transaction, grid: DataFrame, layout: IndicatorLayout
) -> None:
    systems = sort_array(collect_set("payment_system")).alias("systems")
    files_df = indicator_sheets.indicator_files(grid, layout)
    _write_master(
        draft,
        INDICATOR_FILES,
        files_df,
        SYSTEMS_MASTER,
        indicator_sheets.payment_systems_master,
        systems,
    )


def _write_master(
    draft: Transaction,
    source_table: str,
    df: DataFrame,
    master_table: str,
    build_master: Callable[[DataFrame], DataFrame],
    *extra_metrics: Column,
) -> None:
    """Write valid rows to ``source_table``, quarantine the rest, then build the master table and record its metrics."""
    counts = draft.replace_checked(
        source_table, df.select("*", rejection(*df.columns)).drop("reject_reason")
    )
    metrics = [
        size(collect_set("report_month")).alias("months"),
        F.min("report_month").cast("string").alias("first_month"),
        F.max("report_month").cast("string").alias("last_month"),
        *extra_metrics,
    ]
    stats = draft.replace(
        master_table,
        build_master(draft.read(source_table)),
        unless_empty=True,
        measures=metrics,
    )
    if stats["rows"] or f"{master_table}_csv" not in draft:
        draft.replace(f"{master_table}_csv", draft.read(master_table), "csv")
    draft.notes[master_table] = {**stats, "rejected": counts["rejected"]}
    if stats["rows"]:
        logger.info("%s: %s", master_table, draft.notes[master_table])
    else:
        logger.warning(
            "%s: nothing usable was found, so any earlier output stays.", master_table
        )
