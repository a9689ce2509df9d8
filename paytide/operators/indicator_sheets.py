"""Build the payment-system master table from decoded indicator workbooks.

The input can contain any number of duplicate rows and files, so each workbook is first reduced to one
row using map-side partial aggregation. No window function runs over the raw rows of a file or market.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from paytide.functions.choices import first_match
from paytide.functions.file_names import SYSTEMS, is_report_file, pattern_rank
from paytide.functions.numeric import lakh_to_million, round_binary
from paytide.functions.parsing import parse_number, parse_sheet_month, strip_whitespace
from paytide.functions.systems import SYSTEM_NAMES
from paytide.operators.picking import keep_first
from paytide.operators.series import MONTH_KEY
from paytide.operators.shares import SHARE_COLUMNS, market_share
from paytide.session import with_columns_evaluated_once

# Maps row labels in an indicator sheet to payment systems.
INDICATOR_LABELS = {
    "2.6 UPI @": "UPI",
    "2.3 IMPS": "IMPS",
    "2.5 NEFT": "NEFT",
    "1.1 Customer Transactions": "RTGS",
    "4.1.1 PoS based $": "Credit_Card",
    "4.2.1 PoS based $": "Debit_Card",
}

_CREDIT, _DEBIT = "Credit_Card", "Debit_Card"


@dataclass(frozen=True)
class IndicatorLayout:
    """The layout of an indicator sheet. Cell indices are 0-based and row numbers are 1-based.

    The two card labels differ only in their numbering, so the first card row is treated as credit and
    later ones as debit, unless ``cards_by_label`` is set.
    """

    labels: Mapping[str, str] = field(default_factory=INDICATOR_LABELS.copy)
    label_cell: int = 1
    volume_cell: int = 5
    value_cell: int = 9
    last_row: int = 60
    cards_by_label: bool = False


def indicator_files(
    grid: DataFrame, layout: IndicatorLayout = IndicatorLayout()
) -> DataFrame:
    """Return one row per indicator workbook, with its month or ``reject_reason`` and its labelled rows as ``matches``.

    The month is parsed from the first sheet's name and the measures are read from the active sheet.
    ``layout.last_row`` bounds the size of ``matches``.
    """
    label, row_no = col("label"), col("row_no")
    is_match = label.isin(*layout.labels) & (row_no <= layout.last_row)
    system = first_match(
        (label == label_text, name) for label_text, name in layout.labels.items()
    )
    measure_cells = {"volume_lakh": layout.volume_cell, "value_cr": layout.value_cell}
    parsed_df = with_columns_evaluated_once(
        _with_row_labels(grid, layout),
        {
            name: when(is_match, parse_number(get("cells", index)))
            for name, index in measure_cells.items()
        },
    )
    match = when(
        is_match, struct(row_no, system.alias("payment_system"), *measure_cells)
    )
    matches = sort_array(collect_set(match))
    if not layout.cards_by_label:
        matches = _assign_card_types_by_position(
            matches, F.min(when(is_match & system.isin(_CREDIT, _DEBIT), row_no))
        )
    files = _aggregate_workbooks(parsed_df, matches.alias("matches"))
    return files.withColumn(
        "reject_reason", when(isnull("report_month"), "bad_sheet_month")
    )


def extract_labelled_rows(files: DataFrame) -> DataFrame:
    """Explode the ``matches`` of ``indicator_files``. ``is_last`` flags the row used for each file and system."""
    is_last = _last_match().row_no == col("row_no")
    return files.select("*", inline("matches")).select(
        "file_path",
        "market_id",
        "row_no",
        "payment_system",
        *_published_figures(),
        is_last.alias("is_last")
    )


def payment_systems_master(usable_files: DataFrame) -> DataFrame:
    """Return six rows with market shares per market and month, from its first valid file in ``indicator_files``.

    Files are not merged: a system missing from the selected file stays null even if a later file has it.
    """
    selected_files = keep_first(
        usable_files, MONTH_KEY, [pattern_rank(col("file_path"), SYSTEMS), "file_path"]
    )
    id_cols = [*MONTH_KEY, "month_label", "payment_system"]
    panel = (
        selected_files.withColumn("payment_system", explode(lit(list(SYSTEM_NAMES))))
        .withColumn("match", _last_match())
        .select(*id_cols, "match.volume_lakh", "match.value_cr")
        .select(*id_cols, *_published_figures())
    )
    return market_share(panel).select(*panel.columns, *SHARE_COLUMNS)


def report_layout_drift(
    grid: DataFrame, layout: IndicatorLayout = IndicatorLayout()
) -> DataFrame:
    """Summarize each label's row position in each month's workbooks, including rows past ``layout.last_row``."""
    row_no = col("row_no")

    def first_position(label: str) -> Column:
        return struct(
            lit(label).alias("label"),
            F.min(when(col("label") == label, row_no)).alias("row_no"),
        )

    return (
        _aggregate_workbooks(
            _with_row_labels(grid, layout),
            array(*map(first_position, layout.labels)).alias("positions"),
        )
        .filter(isnotnull("report_month"))
        .select("report_month", inline("positions"))
        .groupBy("report_month", "label")
        .agg(
            count("*").alias("file_count"),
            count_if(row_no <= layout.last_row).alias("files_found"),
            count_if(row_no > layout.last_row).alias("files_too_low"),
            count_if(row_no.isNull()).alias("files_missing"),
            F.min(row_no).alias("min_row_no"),
            F.max(row_no).alias("max_row_no"),
        )
    )


def _with_row_labels(grid: DataFrame, layout: IndicatorLayout) -> DataFrame:
    """Filter to indicator workbooks and add a ``label`` column, which is null outside the active sheet."""
    label = when(col("is_active"), strip_whitespace(get("cells", layout.label_cell)))
    return grid.filter(is_report_file(col("file_path"), SYSTEMS)).withColumn(
        "label", label
    )


def _aggregate_workbooks(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate each workbook to one row with ``agg_expr`` and the month parsed from its first sheet's name."""
    first_sheet_name = when(col("sheet_index") == 0, col("sheet_name"))
    files = df.groupBy("file_path", "market_id").agg(
        F.max(first_sheet_name).alias("month_label"), agg_expr
    )
    return files.withColumn("report_month", parse_sheet_month(col("month_label")))


def _assign_card_types_by_position(matches: Column, first_card_row: Column) -> Column:
    def assign_card_type(match: Column) -> Column:
        card_match = match.withField(
            "payment_system",
            when(match.row_no == first_card_row, _CREDIT).otherwise(_DEBIT),
        )
        return when(match.payment_system.isin(_CREDIT, _DEBIT), card_match).otherwise(
            match
        )

    return transform(matches, assign_card_type)


def _last_match() -> Column:
    """Return the match for the row's ``payment_system``, taking the last one if the system is listed more than once."""
    system_matches = F.filter(
        "matches", lambda match: match.payment_system == col("payment_system")
    )
    return try_element_at(system_matches, lit(-1))


def _published_figures() -> list[Column]:
    return [
        lakh_to_million(col("volume_lakh")).alias("volume_mn"),
        round_binary(col("value_cr")).alias("value_cr"),
    ]
