"""Selection, naming and parsing of tables extracted from PDF reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from paytide.functions.labels import table_slug
from paytide.functions.parsing import parse_month, parse_number, strip_whitespace
from paytide.session import with_columns_evaluated_once

PRIMARY = "primary"
FALLBACK = "fallback"
NO_EXTRACTOR = "none"

_TABLE_KEY = ("source_file", "extractor", "_page", "table_index")
_TABLES_PER_BLOCK = 256


def table_sizes(tables: DataFrame) -> DataFrame:
    """Return the key and ``data_rows`` count of each distinct table from a ``.pdf`` file."""
    return (
        _filter_pdf_tables(tables)
        .select(*_TABLE_KEY, _data_row_count().alias("data_rows"))
        .distinct()
    )


def select_usable_tables(
    tables: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Return each report's usable tables, deduplicated, with a ``table_name`` numbered from 0.

    A usable table has a header and at least one data row. The fallback extractor's tables are used
    only for reports where the primary extractor found nothing usable. Pass a precomputed
    ``table_sizes`` result as ``sizes`` to save a scan.
    """
    usable_tables = _filter_pdf_tables(tables).filter(
        (_data_row_count() > 0) & col("extractor").isin(PRIMARY, FALLBACK)
    )
    usable_keys = (
        usable_tables
        if sizes is None
        else sizes.filter("data_rows > 0").filter(
            col("extractor").isin(PRIMARY, FALLBACK)
        )
    )
    table_name = concat(
        table_slug(col("source_file")), lit("_table_"), col("_number").cast("string")
    )
    return (
        usable_tables.dropDuplicates(_TABLE_KEY)
        .join(_number_tables(usable_keys), list(_TABLE_KEY))
        .select(
            "source_file",
            table_name.alias("table_name"),
            "extractor",
            "page_number",
            "table_index",
            "table_rows",
        )
    )


def promote_table_headers(usable_tables: DataFrame) -> DataFrame:
    """Return one row per data cell, with its column header and source metadata.

    The output is in long format because headers may be null, empty or duplicated, and rows may be ragged.
    """
    source_cols = usable_tables.drop("extractor", "table_rows").columns
    empty_array = array().cast("array<string>")
    header_cell_pairs = arrays_zip(
        coalesce("header", empty_array).alias("column_name"),
        coalesce("cells", empty_array).alias("cell_value"),
    )
    return (
        _explode_rows(
            usable_tables.select(
                *source_cols, get("table_rows", 0).alias("header"), "table_rows"
            )
        )
        .select(
            *source_cols,
            "row_no",
            posexplode(header_cell_pairs).alias("column_no", "pair"),
        )
        .select(*source_cols, "row_no", "column_no", "pair.*")
    )


def to_wide_records(usable_tables: DataFrame) -> DataFrame:
    """Build each table's ``records``: its rows padded to equal length with empty strings, plus source metadata.

    The metadata headers are ``_source_file``, ``_page_number`` and ``_table_index``. The fallback
    extractor does not report page numbers, so its tables omit ``_page_number``.
    """

    def build_metadata(
        source_file: Column, page_number: Column, table_index: Column
    ) -> Column:
        return when(
            col("extractor") == FALLBACK, array(source_file, table_index)
        ).otherwise(array(source_file, page_number, table_index))

    def build_record(cells: Column, row_no: Column) -> Column:
        source_cols = ("source_file", "page_number", "table_index")
        metadata_headers = build_metadata(*(lit(f"_{name}") for name in source_cols))
        metadata_values = build_metadata(
            *(coalesce(col(name).cast("string"), lit("")) for name in source_cols)
        )
        padded_cells = zip_with(
            coalesce(cells, array()),
            "blanks",
            lambda cell, blank: coalesce(cell, blank),
        )
        return concat(
            padded_cells, when(row_no == 0, metadata_headers).otherwise(metadata_values)
        )

    max_width = array_max(
        transform("table_rows", lambda cells: coalesce(array_size(cells), lit(0)))
    )
    with_padding = with_columns_evaluated_once(
        usable_tables, {"blanks": array_repeat(lit(""), max_width)}
    )
    return with_padding.select(
        "source_file",
        "table_name",
        transform("table_rows", build_record).alias("records"),
    )


def report_tables_to_series(usable_tables: DataFrame) -> DataFrame:
    """Parse the tables that have month, volume and value columns into typed rows."""

    def find_column_index(prefix: str) -> Column:
        prefix_matches = transform(
            get("table_rows", 0),
            lambda name: lower(strip_whitespace(name)).startswith(prefix),
        )
        return array_position(prefix_matches, True).cast("int") - 1

    column_indexes = {
        name: find_column_index(name) for name in ("month", "volume", "value")
    }
    series_tables = with_columns_evaluated_once(usable_tables, column_indexes).filter(
        least(*column_indexes) >= 0
    )
    rows_with_month = with_columns_evaluated_once(
        _explode_rows(series_tables),
        {"report_month": parse_month(get("cells", "month"))},
    )
    return rows_with_month.dropna(subset="report_month").select(
        "source_file",
        "table_name",
        "row_no",
        "report_month",
        parse_number(get("cells", "volume")).alias("volume_mn"),
        parse_number(get("cells", "value")).alias("value_cr"),
    )


def extractor_fallback_audit(sizes: DataFrame) -> DataFrame:
    """Summarise ``table_sizes`` per report: usable tables per extractor, skipped tables and the chosen extractor."""
    data_rows = col("data_rows")
    is_usable_primary, is_usable_fallback = (
        (col("extractor") == name) & (data_rows > 0) for name in (PRIMARY, FALLBACK)
    )
    chosen_extractor = when(bool_or(is_usable_primary), PRIMARY).when(
        bool_or(is_usable_fallback), FALLBACK
    )
    return sizes.groupBy("source_file").agg(
        count_if(is_usable_primary).alias("primary_tables"),
        count_if(is_usable_fallback).alias("fallback_tables"),
        count_if(data_rows == 0).alias("skipped_tables"),
        chosen_extractor.otherwise(NO_EXTRACTOR).alias("chosen"),
        coalesce(
            F.sum(when(is_usable_primary, data_rows)),
            F.sum(when(is_usable_fallback, data_rows)),
            lit(0),
        ).alias("data_rows"),
    )


def _filter_pdf_tables(tables: DataFrame) -> DataFrame:
    """Keep tables from ``.pdf`` files and add a non-null ``_page`` key that sorts missing page numbers first."""
    page_key = coalesce(col("page_number").cast("bigint"), lit(-(2**32)))
    return tables.filter(col("source_file").endswith(".pdf")).withColumn(
        "_page", page_key
    )


def _data_row_count() -> Column:
    return greatest(array_size("table_rows") - 1, lit(0))


def _explode_rows(tables: DataFrame) -> DataFrame:
    """Explode ``table_rows`` into one row per data row, with a 1-based ``row_no`` and its ``cells``."""
    other_cols = tables.drop("table_rows").columns
    return tables.select(
        *other_cols, posexplode("table_rows").alias("row_no", "cells")
    ).filter("row_no > 0")


def _number_tables(usable_keys: DataFrame) -> DataFrame:
    """Number the chosen extractor's tables within each report, using only their key columns.

    The input may be skewed towards one report, so the window runs on short per-page arrays of
    indexes and the table contents are never partitioned by report.
    """
    blocks = usable_keys.groupBy(
        "source_file",
        "extractor",
        "_page",
        floor(col("table_index") / _TABLES_PER_BLOCK).alias("block"),
    ).agg(sort_array(collect_set("table_index")).alias("indexes"))
    primary_first_window = Window.partitionBy("source_file").orderBy(
        col("extractor") != PRIMARY, "_page", "block"
    )
    cumulative_window = primary_first_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocks.withColumns(
            {
                "chosen": first("extractor").over(cumulative_window),
                "before": F.sum(size("indexes")).over(cumulative_window)
                - size("indexes"),
            }
        )
        .filter(col("extractor") == col("chosen"))
        .select("*", posexplode("indexes").alias("offset", "table_index"))
        .select(*_TABLE_KEY, (col("before") + col("offset")).alias("_number"))
    )
