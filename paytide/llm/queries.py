"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    length,
    sha2,
    size,
    sort_array,
)

from paytide.llm.curriculum import plan_mix
from paytide.llm.decontamination import find_contamination
from paytide.llm.html_extraction import extract_main_text
from paytide.llm.language_model import score_documents
from paytide.llm.line_dedup import remove_similar_lines
from paytide.llm.near_duplicates import find_near_duplicates
from paytide.llm.quality_classifier import score_quality, train_quality_model
from paytide.llm.quality_rules import evaluate_quality_rules
from paytide.llm.token_files import read_token_files, write_token_files
from paytide.llm.warc import read_archives, write_archives
from paytide.session import create_scratch_folder
from paytide.sources.feeds import feed_path

EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from a data directory."""
    return spark.read.parquet(feed_path(data_dir, table_name))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 90% of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), training=_fold_id(10) != 0
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards in id order, then read them back and summarise each document."""
    folder = create_scratch_folder(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), folder, EOS_TOKEN_ID)
    return token_checksums(spark, folder)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's offset, token count and CRC-32 of its token ids from a folder of token shards."""
    tokens_df = read_token_files(spark, folder, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus from each document."""
    return remove_similar_lines(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained on the labels of two thirds of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(3) == 1
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained representative."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    n_items = size(item_ids).cast("long")
    digest = sha2(array_join(item_ids, ","), 256)
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, then read them back and summarise each record."""
    folder = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id",
        coalesce(length("payload"), "declared_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), "declared_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes the quality rules."""
    metrics_df = evaluate_quality_rules(read_table(spark, data_dir, "documents"))
    detail_cols = ["n_passages", "n_passage_words", "longest_repeat"]
    return metrics_df.select(*metrics_df.drop(*detail_cols).columns, *detail_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in a curriculum with source weights 1, 2 and 3."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    first_position = get("positions", 0).alias("first_position")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", first_position
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
