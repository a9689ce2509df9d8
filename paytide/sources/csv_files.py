"""Parse CSV files exported by other teams, record by record, against an explicit schema.

Spark's CSV reader works for files with a common header and single-line records. Upstream files
vary in column order and contain quoted newlines, and for those the reader loses the raw text and
field count of malformed records. Each unpacked file is therefore streamed through Python's ``csv``
module in a single task, regardless of size, and packed tables are parsed with Spark string functions.
"""

import csv
import io
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    ltrim,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from paytide.functions.choices import first_match
from paytide.functions.fraud import NOT_FRAUD
from paytide.functions.parsing import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
    cast_if_matches,
)
from paytide.sources.feeds import scan_repartitioned
from paytide.sources.filesystem import Location, task_filesystem
from paytide.sources.landing import is_packed
from paytide.sources.listing import list_files

# Fields of a monthly file in positional order: (name, validation pattern, data type).
MONTHLY_FIELDS = (
    ("market_id", INTEGER_PATTERN, "bigint"),
    ("report_month", DATE_PATTERN, "date"),
    ("banks_live", INTEGER_PATTERN, "int"),
    ("volume_mn", DECIMAL_PATTERN, "decimal(12,2)"),
    ("value_cr", DECIMAL_PATTERN, "decimal(15,2)"),
)

LARGE_FILE_BYTES = 2**20

_TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "date": DATE_PATTERN,
    "double": NUMBER_PATTERN,
    "string": "(?s).*",
}
_RECORD_SCHEMA = "file_path string, header array<string>, record_no bigint, record string, fields array<string>"
_BYTE_ORDER_MARK = "\ufeff"
# A quote opens a quoted field only at the start of the field, so a stray quote cannot corrupt other records.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf"(?=[^\r\n])(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n|\z)|,(?:{_QUOTED_PATTERN})?+)*+"
_FIELD_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"


def read_records(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read a dataset's non-blank records, excluding headers. A missing dataset returns no rows.

    ``path`` is a packed table, or a folder in which ``dataset`` is a file or a subfolder of ``*.csv``
    files. Each row has ``file_path``, ``header``, a 1-based ``record_no``, ``record`` and ``fields``.
    """
    if is_packed(path):
        return split_files(
            scan_repartitioned(spark, path, "csv_files").filter(
                col("dataset") == dataset
            )
        )
    files = list_files(spark, path, dataset).filter(col("file_path").endswith(".csv"))
    return files.mapInArrow(
        partial(_read_unpacked_files, address=Location(spark, path).qualified()),
        _RECORD_SCHEMA,
    )


def split_files(files: DataFrame) -> DataFrame:
    """Split (``file_path``, ``content``) rows into the ``read_records`` schema, repartitioning large files' records."""
    is_large = octet_length("content") > LARGE_FILE_BYTES
    large_file_records = _split_records(files.filter(is_large)).repartition(
        "file_path", "record_no"
    )
    return (
        _split_records(files.filter(~is_large))
        .union(large_file_records)
        .withColumn("fields", _fields(col("record")))
    )


def stream_records(
    filesystem: FileSystem, path: str
) -> Iterator[tuple[str, list[str]]]:
    """Yield the raw text and parsed fields of each non-blank record in a file. Runs inside a task."""
    csv.field_size_limit(2**31 - 1)
    raw_lines: list[str] = []

    def capture_line(line: str) -> str:
        raw_lines.append(line)
        return line

    with io.TextIOWrapper(
        filesystem.open_input_stream(path, None), "utf-8-sig", "replace", newline=""
    ) as stream:
        for fields in csv.reader(map(capture_line, stream)):
            if fields:
                yield "".join(raw_lines).removesuffix("\n").removesuffix("\r"), fields
            raw_lines.clear()


def read_master(
    spark: SparkSession, path: str, schema: str, defaults: dict[str, object]
) -> DataFrame:
    """Read CSV files with a header and single-line records, mapping columns to ``schema`` by name.

    Large files are split across tasks. A missing column takes its default, or null. Each row also has
    ``file_path``, ``record`` and, for a wrong field count or an unparseable field, a ``reject_reason``.
    """
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, columnPruning=False
    )
    header = reader.csv(path).columns
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*header, "_corrupt_record"]]
    )
    positional_names = [f"field_{position}" for position in range(len(header))]
    raw_df = (
        reader.schema(string_schema)
        .csv(path)
        .select("*", "_metadata.file_path")
        .toDF(*positional_names, "corrupt", "file_path")
    )

    target_fields = [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]
    columns_by_name = dict(zip(header, map(col, positional_names)))
    fields = array(
        *(
            columns_by_name.get(name, lit(defaults.get(name)).cast("string"))
            for name, _ in target_fields
        )
    )
    record = coalesce("corrupt", array_join(array(*positional_names), ",", ""))
    records = raw_df.select(
        "file_path", record.alias("record"), fields.alias("fields"), "corrupt"
    )
    typed_df = _cast_fields(
        records,
        [(name, _TYPE_PATTERNS[dtype], dtype) for name, dtype in target_fields],
        isnotnull("corrupt"),
    )
    return typed_df.drop("fields", "corrupt")


def monthly_records(records: DataFrame) -> DataFrame:
    """Parse monthly file records into typed columns, keeping the raw text and setting ``reject_reason`` if invalid."""
    typed_df = _cast_fields(
        records, MONTHLY_FIELDS, size("fields") != len(MONTHLY_FIELDS)
    )
    missing_key_reason = when(
        isnull("market_id") | isnull("report_month"), "missing_key"
    )
    return typed_df.withColumn(
        "reject_reason", coalesce("reject_reason", missing_key_reason)
    ).drop("header", "fields")


def news_records(records: DataFrame) -> DataFrame:
    """Parse news file records, resolving fields by name against each file's header."""

    def get_field(name: str) -> Column:
        position = array_position("header", name).cast("int")
        return nullif(get("fields", position - 1), lit(""))

    reject_reason = first_match(
        [
            (size("fields") != size("header"), "field_count"),
            (get_field("headline").isNull(), "missing_headline"),
        ]
    )
    return records.select(
        "file_path",
        "record_no",
        "record",
        get_field("headline").alias("headline"),
        get_field("date").alias("date_text"),
        get_field("url").alias("article_url"),
        coalesce(get_field("fraud_type"), lit(NOT_FRAUD)).alias("fraud_type"),
        get_field("source").alias("source"),
        cast_if_matches(
            get_field("scraped_at"), TIMESTAMP_PATTERN, "timestamp_ntz"
        ).alias("scraped_at"),
        reject_reason.alias("reject_reason"),
    )


def _cast_fields(
    records: DataFrame,
    field_specs: Sequence[tuple[str, str, str]],
    has_wrong_field_count: Column,
) -> DataFrame:
    """Cast ``fields`` to typed columns, treating empty strings and NaN as null, and add a ``reject_reason``."""
    raw_columns = {}
    for position, (name, _, _) in enumerate(field_specs):
        field = get("fields", position)
        raw_columns[f"_{name}"] = when(~field.isin("", "NaN"), field)
    typed_columns = {
        name: cast_if_matches(col(f"_{name}"), pattern, dtype)
        for name, pattern, dtype in field_specs
    }
    parse_errors = [
        (isnotnull(f"_{name}") & isnull(name), f"bad_{name}") for name in typed_columns
    ]
    reject_reason = first_match([(has_wrong_field_count, "field_count"), *parse_errors])
    return (
        records.withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("reject_reason", reject_reason)
        .drop(*raw_columns)
    )


def _read_unpacked_files(
    batches: Iterator[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = task_filesystem(address)
    rows, buffered_size = [], 0
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        records = stream_records(filesystem, f"{root}/{path}")
        header_text, header = next(records, ("", []))
        for record_no, (record, fields) in enumerate(records, start=1):
            rows.append(
                {
                    "file_path": path,
                    "header": header,
                    "record_no": record_no,
                    "record": record,
                    "fields": fields,
                }
            )
            buffered_size += len(header_text) + len(record)
            if buffered_size >= LARGE_FILE_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _split_records(files: DataFrame) -> DataFrame:
    records = regexp_extract_all(
        ltrim("content", lit(_BYTE_ORDER_MARK)), lit(_RECORD_PATTERN), 0
    )
    return (
        files.withColumn("records", records)
        .withColumn("header", _fields(get("records", 0)))
        .select(
            "file_path",
            "header",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .filter(col("record_no") > 0)
    )


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )
