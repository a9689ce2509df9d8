"""Builders for small test DataFrames, feeds and workbooks. All data is synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paytide.schemas import FEED_SCHEMAS

MONTHLY_HEADER = ["Month", "Banks", "Volume", "Value"]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def month(number: int) -> date:
    """Return the first day of the month that is ``number`` months after April 2023."""
    year, index = divmod(2023 * 12 + 3 + number, 12)
    return date(year, index + 1, 1)


def make_arrow_table(rows: Sequence[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema. Decimal columns also accept ints and floats."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = []
    for position, field in enumerate(arrow_schema):
        values = [row[position] for row in rows]
        if pa.types.is_decimal(field.type):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns.append(pa.array(values, field.type))
    return pa.table(columns, schema=arrow_schema)


def make_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def feed(spark: SparkSession, name: str, rows: Sequence[Sequence]) -> DataFrame:
    return make_dataframe(spark, rows, FEED_SCHEMAS[name])


def write_feed(path: Path, name: str, rows: Sequence[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, FEED_SCHEMAS[name]), path)
    return str(path)


def write_data_folder(folder: Path, feeds: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every feed to ``folder`` as Parquet. Feeds missing from ``feeds`` are written empty."""
    for name in FEED_SCHEMAS:
        write_feed(folder / f"{name}.parquet", name, feeds.get(name, []))
    return str(folder)


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_figure_rows(
    volumes: Sequence, values: Sequence | None = None, market: int = 1
) -> list[tuple]:
    """Build consecutive monthly rows for one market. Values default to a slightly varying multiple of volume."""
    if values is None:
        values = [
            None if volume is None else round(volume * (150 + i % 7), 2)
            for i, volume in enumerate(volumes)
        ]
    return [
        (market, month(i), 10, volume, value)
        for i, (volume, value) in enumerate(zip(volumes, values))
    ]


def make_indicator_row(label: str, volume_lakh: object, value_cr: object) -> list:
    return [None, label, None, None, None, volume_lakh, None, None, None, value_cr]


def workbook(sheets: Mapping[str, Sequence[Sequence]], active: int = 0) -> bytes:
    """Build an xlsx file, storing text cells as inline strings and other cells as numbers."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(number: int, values: Sequence) -> str:
        cells = "".join(
            render_cell(f"{chr(65 + i)}{number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{number}">{cells}</row>'

    xml = {
        name: "".join(render_row(*numbered_row) for numbered_row in enumerate(rows, 1))
        for name, rows in sheets.items()
    }
    return make_raw_workbook(xml, active)


def make_raw_workbook(
    sheets: Mapping[str, str], active: int = 0, shared: str = ""
) -> bytes:
    """Build an xlsx file from row XML. Worksheet parts are numbered in reverse tab order."""
    parts = {
        name: f"worksheets/sheet{len(sheets) - i}.xml" for i, name in enumerate(sheets)
    }
    tabs = "".join(
        f'<sheet name={quoteattr(name)} r:id="tab{i}"/>'
        for i, name in enumerate(sheets)
    )
    sheet_rels = "".join(
        f'<Relationship Id="tab{i}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
        for i, part in enumerate(parts.values())
    )
    strings_rel = f'<Relationship Id="text" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><bookViews><workbookView activeTab="{active}"/>'
            f"</bookViews><sheets>{tabs}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{sheet_rels}{strings_rel}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="{_SPREADSHEET_NS}">{shared}</sst>'
        )
        for name, rows in sheets.items():
            sheet = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
            archive.writestr(f"xl/{parts[name]}", sheet)
    return content.getvalue()
