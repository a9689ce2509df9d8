"""Build the monthly master table from decoded monthly statistics workbooks.

The input can contain any number of duplicate rows and files, so rows are deduplicated map-side before
each shuffle. No window function runs over the raw rows of a file or market.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    isnull,
    lit,
    nullif,
    size,
    struct,
    when,
)

from paytide.functions.choices import first_match
from paytide.functions.file_names import MONTHLY, is_report_file
from paytide.functions.numeric import round_measure
from paytide.functions.parsing import parse_count, parse_month, parse_number
from paytide.operators.picking import keep_first
from paytide.operators.series import FIGURE_COLUMNS, MONTH_KEY, series_metrics

OK = "ok"
MONTHLY_SHEET_WIDTH = 4


def read_monthly_sheets(grid: DataFrame) -> DataFrame:
    """Parse the data rows of monthly workbooks into typed columns and add a validation ``status``.

    The status is the first that applies of ``bad_width`` (the sheet does not have four columns, so all its
    values are set to null), ``bad_month``, ``bad_count`` (the bank count is not a whole number) and ``ok``.
    """
    sheets = grid.filter(
        (col("sheet_index") == 0) & is_report_file(col("file_path"), MONTHLY)
    )
    malformed_files = (
        sheets.groupBy("file_path")
        .agg((F.max(size("cells")) != MONTHLY_SHEET_WIDTH).alias("_misshapen"))
        .filter("_misshapen")
    )
    parsed_df = sheets.filter(col("row_no") > 1).select(
        "file_path",
        "market_id",
        "row_no",
        parse_month(get("cells", 0)).alias("report_month"),
        *(
            parse_number(get("cells", index)).alias(name)
            for index, name in enumerate(FIGURE_COLUMNS, 1)
        ),
    )
    bank_count = col("banks_live")
    has_valid_width = isnull("_misshapen")
    status = first_match(
        [
            (~has_valid_width, "bad_width"),
            (isnull("report_month"), "bad_month"),
            (bank_count.isNotNull() & parse_count(bank_count).isNull(), "bad_count"),
        ],
        default=OK,
    )
    return (
        parsed_df.distinct()
        .join(malformed_files, "file_path", "left")
        .select(
            "file_path",
            "market_id",
            "row_no",
            when(has_valid_width, col("report_month")).alias("report_month"),
            when(has_valid_width, parse_count(bank_count)).alias("banks_live"),
            when(has_valid_width, col("volume_mn")).alias("volume_mn"),
            when(has_valid_width, col("value_cr")).alias("value_cr"),
            status.alias("status"),
        )
    )


def validate_monthly_rows(grid: DataFrame) -> DataFrame:
    """Run ``read_monthly_sheets`` and replace ``status`` with a ``reject_reason`` that is null for valid rows."""
    return (
        read_monthly_sheets(grid)
        .withColumn("reject_reason", nullif("status", lit(OK)))
        .drop("status")
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Keep the rows with a null ``reject_reason`` and drop that column."""
    return validated_df.filter(isnull("reject_reason")).drop("reject_reason")


def deduplicate_monthly_reports(usable_rows: DataFrame) -> DataFrame:
    """Deduplicate by market and month, keeping the first row by file path and row number."""
    return keep_first(usable_rows, MONTH_KEY, ["file_path", "row_no"])


def round_figures(df: DataFrame) -> DataFrame:
    """Round volume and value. Apply this last, because growth is computed from the unrounded values."""
    return df.withColumns(
        {name: round_measure(col(name)) for name in ("volume_mn", "value_cr")}
    )


def monthly_master(usable_rows: DataFrame) -> DataFrame:
    """Build one deduplicated time series per market, with derived metrics, from valid monthly rows."""
    deduplicated_df = deduplicate_monthly_reports(usable_rows).select(
        *MONTH_KEY, *FIGURE_COLUMNS
    )
    return round_figures(series_metrics(deduplicated_df))


def report_overlap_conflicts(usable_rows: DataFrame) -> DataFrame:
    """Return the months reported more than once per market, with the retained row and the range of volumes."""
    month_stats = usable_rows.groupBy(MONTH_KEY).agg(
        count("*").alias("copies"),
        count_distinct("file_path").alias("file_count"),
        count_distinct(struct(*FIGURE_COLUMNS)).alias("versions"),
        F.min(struct("file_path", "row_no", "volume_mn")).alias("kept"),
        F.min("volume_mn").alias("min_volume_mn"),
        F.max("volume_mn").alias("max_volume_mn"),
    )
    return month_stats.filter(col("copies") > 1).select(
        "market_id",
        "report_month",
        "copies",
        "file_count",
        "versions",
        *(
            col("kept")[name].alias(f"kept_{name}")
            for name in ("file_path", "row_no", "volume_mn")
        ),
        "min_volume_mn",
        "max_volume_mn",
    )
