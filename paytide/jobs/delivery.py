"""Deliver refresh results to stable paths for tools that read plain files.

Each output is stored in ``<folder>/<format>/<name>/`` as ``part-000000.<format>`` and so on. It is first
written in full to a staging folder, and each part file then replaces the one with the same number. Stale
part files from an earlier, larger delivery are emptied; other files are untouched. Delivery is not atomic:
readers may see part files from two deliveries while one is running, or until an interrupted one is rerun.
"""

import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, length, lit

from paytide.jobs.cleaning import MONTHLY_MASTER, SYSTEMS_MASTER
from paytide.jobs.detection import SCORED_MONTHS
from paytide.jobs.news import ARTICLES
from paytide.jobs.refresh import CLEAN, DETECT, NEWS
from paytide.session import run_concurrently
from paytide.sources.filesystem import Location
from paytide.sources.formats import read_files, write_files
from paytide.sources.store import Store

# Maps each output's (name, format) to its source (stage, table).
OUTPUTS = {
    ("clean_upi_monthly", "csv"): (CLEAN, MONTHLY_MASTER),
    ("clean_payment_systems", "csv"): (CLEAN, SYSTEMS_MASTER),
    ("anomaly_results", "csv"): (DETECT, SCORED_MONTHS),
    ("news_raw", "csv"): (NEWS, ARTICLES),
    ("news_raw", "json"): (NEWS, ARTICLES),
}


def output_path(folder: str, name: str, file_format: str) -> str:
    """Return the delivery path for an output."""
    return f"{folder.rstrip('/')}/{file_format}/{name}"


def deliver_outputs(spark: SparkSession, refresh_dir: str, folder: str) -> None:
    """Deliver the ``full_refresh`` outputs. An empty master or news table does not overwrite an earlier delivery."""
    staging_dir = Location(spark, folder).new_temporary_folder("_pending")

    def deliver_output(name: str, file_format: str, stage: str, table: str) -> None:
        df = Store(spark, f"{refresh_dir}/{stage}").read(table)
        target_dir = Location(spark, output_path(folder, name, file_format))
        if stage == DETECT or not target_dir.names() or not df.isEmpty():
            _replace_part_files(
                df, file_format, staging_dir / f"{name}.{file_format}", target_dir
            )

    run_concurrently(
        spark,
        [
            partial(deliver_output, *output, *source)
            for output, source in OUTPUTS.items()
        ],
    )


def delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals for each output by reading all files under its path, as an external tool would."""

    def summarize(name: str, file_format: str) -> DataFrame:
        schema = "headline string" if file_format == "json" else None
        path = output_path(folder, name, file_format)
        df = read_files(spark, [path], file_format, schema, recursiveFileLookup="true")
        market_count = total_volume = headline_chars = lit(None)
        if "headline" in df.columns:
            headline_chars = coalesce(F.sum(length("headline")), lit(0))
        else:
            market_count = count_distinct("market_id")
            total_volume = coalesce(
                F.sum(col("volume_mn").try_cast("decimal(38,2)")), lit(0)
            )
        return df.agg(
            lit(name).alias("output_name"),
            lit(file_format).alias("file_format"),
            count("*").alias("row_count"),
            market_count.cast("bigint").alias("market_count"),
            total_volume.cast("decimal(38,2)").alias("total_volume_mn"),
            headline_chars.cast("bigint").alias("headline_chars"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(summarize, *output) for output in OUTPUTS]),
    )


def _replace_part_files(
    df: DataFrame, file_format: str, staging_dir: Location, target_dir: Location
) -> None:
    write_files(df, staging_dir.path, file_format)
    staged_names = [name for name in staging_dir.names() if name.startswith("part-")]
    target_names = [
        f"part-{index:06}.{file_format}" for index in range(len(staged_names))
    ]
    existing_names = {
        name
        for name in target_dir.names()
        if re.fullmatch(rf"part-[0-9]{{6,}}\.{file_format}", name)
    }
    target_dir.make_folder()
    for name, staged_name in zip(target_names, staged_names):
        (target_dir / name).replace_with(staging_dir / staged_name)
    for name in existing_names.difference(target_names):
        (staging_dir / name).create_text(
            ",".join(df.columns) + "\n" if file_format == "csv" else ""
        )
        (target_dir / name).replace_with(staging_dir / name)
