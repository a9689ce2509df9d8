"""Read raw workbooks from landing folders, either as individual files or packed into a Parquet table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    localtimestamp,
    regexp_extract,
    size,
    struct,
    when,
)

from paytide.functions.file_names import (
    REPORT_PATTERNS,
    file_name,
    is_report_file,
    pattern_rank,
)
from paytide.session import cached
from paytide.sources.feeds import scan_parquet, scan_repartitioned
from paytide.sources.filesystem import Location
from paytide.sources.listing import list_files, with_content

IGNORED = "ignored"
# Market ID for unpacked files outside any market folder, as in a single-market deployment.
DEFAULT_MARKET = 0


def is_packed(path: str) -> bool:
    """Return whether a path is a packed Parquet table (one file per row) rather than a folder of raw files.

    Packing avoids storing millions of small files.
    """
    return path.rstrip("/").endswith(".parquet")


def read_landing(
    spark: SparkSession, path: str, market_level: int | None = None
) -> DataFrame:
    """Return ``file_path``, ``market_id`` and ``size_bytes`` for every file in a landing folder.

    An unpacked file's market ID is the numeric folder name at the 1-based depth ``market_level`` under
    the landing folder, e.g. depth 2 for ``2024/7/report.xlsx``. By default, the first all-digit folder is used.
    """
    if is_packed(path):
        size_bytes = coalesce(length("content"), lit(0)).cast("bigint")
        return scan_parquet(spark, path, "workbook_files").select(
            "file_path", "market_id", size_bytes.alias("size_bytes")
        )
    prefix_pattern = (
        r"(?:\A|/)" if market_level is None else rf"\A(?:[^/]*/){{{market_level - 1}}}"
    )
    parsed_market_id = regexp_extract(
        "file_path", f"{prefix_pattern}([0-9]+)/", 1
    ).try_cast("bigint")
    market_id = coalesce(parsed_market_id, lit(DEFAULT_MARKET)).alias("market_id")
    return list_files(spark, path).select("file_path", market_id, "size_bytes")


def read_reports(
    spark: SparkSession, path: str, market_level: int | None = None
) -> DataFrame:
    """Read the landing files whose names match a report pattern, including their ``content``."""
    if is_packed(path):
        return filter_report_files(
            scan_repartitioned(spark, path, "workbook_files"), *REPORT_PATTERNS
        )
    return with_content(
        filter_report_files(read_landing(spark, path, market_level), *REPORT_PATTERNS),
        path,
    )


def pack_new_reports(
    spark: SparkSession,
    landing_path: str,
    inbox_path: str,
    kind: str,
    market_level: int | None = None,
) -> None:
    """Append a landing folder's new reports of one kind to a packed table usable as a streaming source.

    A file whose size has changed counts as new, so a file ingested mid-upload is ingested again.
    """
    landing_df = filter_report_files(
        read_landing(spark, landing_path, market_level), kind
    )
    Location(spark, inbox_path).make_folder()
    packed_df = spark.read.schema(landing_df.schema).parquet(inbox_path)
    with cached(
        landing_df.join(packed_df, ["file_path", "size_bytes"], "left_anti")
    ) as new_files:
        if not new_files.isEmpty():
            repartitioned_df = new_files.repartition(
                spark.sparkContext.defaultParallelism, "file_path"
            )
            with_content(repartitioned_df, landing_path).withColumn(
                "arrived_at", localtimestamp()
            ).write.parquet(inbox_path, "append")


def scan_report_files(files: DataFrame) -> DataFrame:
    """Classify files by name, returning one row per matching report kind, or one ``ignored`` row if none match."""
    path = col("file_path")

    def build_match(kind: str, rank: Column) -> Column:
        return struct(
            lit(kind).alias("report_kind"), rank.cast("int").alias("pattern_rank")
        )

    candidates = array(
        *(build_match(kind, pattern_rank(path, kind)) for kind in REPORT_PATTERNS)
    )
    matches = F.filter(candidates, lambda candidate: candidate.pattern_rank.isNotNull())
    classifications = when(size(matches) > 0, matches).otherwise(
        array(build_match(IGNORED, lit(None)))
    )
    return files.select(
        path,
        "market_id",
        file_name(path).alias("file_name"),
        inline(classifications),
        "size_bytes",
    )


def filter_report_files(files: DataFrame, *kinds: str) -> DataFrame:
    """Keep files whose names match any of the given report kinds."""
    return files.filter(is_report_file(col("file_path"), *kinds))
