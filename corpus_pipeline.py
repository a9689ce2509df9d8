"""Build training token shards from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder, and its result is
materialized as Parquet for the next stage. All stages but the last preserve the document schema. The
first stage drops documents with null or empty text; each operator documents its other edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
)

from paytide.llm.curriculum import mix_sources
from paytide.llm.decontamination import drop_contaminated
from paytide.llm.near_duplicates import drop_near_duplicates
from paytide.llm.quality_rules import drop_low_quality
from paytide.llm.queries import EOS_TOKEN_ID, read_table, token_checksums
from paytide.llm.staging import settle
from paytide.llm.token_files import write_token_files
from paytide.session import build_session, create_scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet per-source targets, and sort them into training order."""
    return mix_sources(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token shards in the storage order of ``docs``, then read them back and return per-row checksums.

    Without a ``folder``, the shards are temporary and last until the application exits.
    """
    folder = folder or create_scratch_folder(spark, "tokens")
    # Sort by file name length first, so that part numbers with more digits sort after shorter ones.
    file_path = input_file_name()
    storage_order = [
        length(file_path),
        file_path,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]
    write_token_files(docs, folder, EOS_TOKEN_ID, order=storage_order)
    return token_checksums(spark, folder)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing the token shards to ``folder`` if given."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir))
    return write_tokens(spark, docs, sf_dir, folder)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token shards for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    checksums_df = run(build_session("corpus_pipeline"), args.data_dir, args.output)
    checksums_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
