"""File formats for stored tables, with the options needed for a lossless round trip."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TEXT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}
# Readers and writers use the same options. In CSV, the double quote is the only escape character.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        **_TEXT_OPTIONS,
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {**_TEXT_OPTIONS, "ignoreNullFields": "false"},
}
FORMATS = tuple(_FORMAT_OPTIONS)


def write_files(
    frame: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame to a new folder as Parquet, UTF-8 CSV with a header, or JSON Lines.

    In CSV, null is written as an empty field and an empty string as ``""``.
    """
    writer = frame.write.format(file_format).options(**_FORMAT_OPTIONS[file_format])
    writer.partitionBy(*partition_by).save(path)


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType | str | None,
    **options: str
) -> DataFrame:
    """Read folders written by ``write_files``. Without a schema, CSV has string columns named by its header."""
    if file_format == "csv":
        # The reader substitutes ``nullValue`` for empty fields and also reads any matching string as null.
        # A freshly generated sentinel cannot collide with values in existing files.
        options["nullValue"] = uuid.uuid4().hex
    return spark.read.load(
        list(paths), file_format, schema, **_FORMAT_OPTIONS[file_format], **options
    )
