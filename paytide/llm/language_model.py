"""Score documents with a distributed n-gram model trained on the corpus itself.

Documents are packed into blocks. For each n-gram length, every block sends its distinct n-grams and
their local counts to the shards that own them, and receives the corpus totals (following Brants
et al., 2007). Shards are range-partitioned by n-gram hash, so frequent words or histories cause no
skew. Each block then builds and traverses only the part of the backoff automaton that it can reach.
Nothing is pruned or broadcast, and no single machine has to hold the model.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from paytide.llm.automaton import BackoffAutomaton, TokenBlock, SmoothingParams
from paytide.llm.staging import setting, settle
from paytide.llm.text import (
    to_list_array,
    pack_arrays,
    encode_varints,
    reduce_segments,
    run_start_mask,
    iter_text_chunks,
    unpack_arrays,
    decode_varints,
    to_utf8_bytes,
)

# Keep Arrow batches small: each batch sent to Python is held in several copies, off-heap.
_ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
_BLOCKS_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, texts array<binary>, n_bytes long"
)
_REQUESTS_SCHEMA = "shard long, block long, keys binary, counts binary"
_RESPONSES_SCHEMA = (
    "shard long, block long, counts binary, shard_total long, shard_distinct long"
)
_SCORES_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double
"""


def score_documents(
    documents: DataFrame,
    training: Column,
    smoothing: SmoothingParams = SmoothingParams(),
    block_bytes: int = 2**21,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Train on the rows where ``training`` is true, and score all rows.

    Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end-of-text token per
    document. N-grams are identified by 64-bit hash. There is one shard per ``shard_bytes`` of
    text; ``shard_bytes`` and ``block_bytes`` bound task memory and do not affect the result. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the
    text's log10 probability under the unigram model (``base_score``) and under the n-gram model
    (``score``), and the n-gram model's ``perplexity``.

    Every row is scored and every training row is counted, including rows with null or duplicate ids.
    A null text is treated as empty, so it has only the end-of-text token. Rows where ``training`` is null
    are held out. Without training rows, every token is unknown and scores 0. Empty input gives an empty result.
    """
    input_df = documents.select(
        col("doc_id").cast("long"),
        coalesce(training, lit(False)),
        to_utf8_bytes("text"),
    )
    packed = input_df.mapInArrow(
        partial(_pack_blocks, block_bytes=block_bytes), _BLOCKS_SCHEMA
    )
    with setting(documents.sparkSession, *_ARROW_BATCH_SIZE_CONF):
        blocks = settle(
            packed.withColumn("block", monotonically_increasing_id()), large_rows=True
        )
    shards = (blocks.agg(F.sum("n_bytes")).first()[0] or 0) // shard_bytes + 1

    responses_by_length = {}
    # The longest n-grams have the largest shuffle, so process them first, before any responses occupy disk.
    for length in range(smoothing.order, 0, -1):
        requests = blocks.drop("doc_ids").mapInArrow(
            partial(_build_count_requests, length=length, shards=shards),
            _REQUESTS_SCHEMA,
        )
        with setting(documents.sparkSession, *_ARROW_BATCH_SIZE_CONF):
            responses_df = settle(
                requests.groupBy("shard").applyInArrow(
                    _aggregate_shard_counts, _RESPONSES_SCHEMA
                )
            )
        responses_by_length[length] = responses_df.withColumn("length", lit(length))

    unigram_stats = (
        responses_by_length[1]
        .select("shard", "shard_total", "shard_distinct")
        .distinct()
    )
    train_tokens, vocab_size = unigram_stats.agg(
        F.sum("shard_total"), F.sum("shard_distinct")
    ).first()
    counts = reduce(DataFrame.unionByName, responses_by_length.values()).select(
        "block", "length", "shard", "counts"
    )

    def score_group(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block_table, responses, smoothing, train_tokens, vocab_size)

    scored = (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(score_group, _SCORES_SCHEMA)
    )
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_chunks(batches, block_bytes):
        columns = [
            to_list_array(values, [len(texts)])
            for values in [*rows.columns, pa.array(texts, pa.binary())]
        ]
        n_bytes = pa.array([sum(len(text) + 1 for text in texts)])
        yield pa.record_batch(
            [*columns, n_bytes], names=["doc_ids", "training", "texts", "n_bytes"]
        )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block and shard, with the block's n-grams in that shard and their counts in its training texts."""
    for row in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        block = TokenBlock(row["texts"])
        ngrams = block.grams(length)
        training_mask = np.repeat(row["training"], block.counts) & (ngrams.at >= 0)
        counts = np.bincount(ngrams.at[training_mask], minlength=len(ngrams.keys))
        shard_ids, sizes = np.unique(
            (ngrams.keys >> 32) * shards >> 32, return_counts=True
        )
        yield pa.record_batch(
            {
                "shard": shard_ids.astype(np.int64),
                "block": np.full(len(shard_ids), row["block"]),
                "keys": pack_arrays(ngrams.keys, sizes),
                "counts": pack_arrays(counts.astype("<u4"), sizes),
            }
        )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum one shard's counts by n-gram and return the totals for each request, preserving its key order."""
    (keys, sizes), (counts, _) = unpack_arrays(requests["keys"], "<u8"), unpack_arrays(
        requests["counts"], "<u4"
    )
    sort_order = np.argsort(keys)
    group_starts = np.flatnonzero(run_start_mask(keys[sort_order]))
    totals = np.add.reduceat(counts[sort_order], group_starts, dtype=np.int64)
    response_counts = np.empty(len(keys), "<i8")
    response_counts[sort_order] = np.repeat(
        totals, np.diff(group_starts, append=len(keys))
    )
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "counts": encode_varints(response_counts, sizes),
            "shard_total": np.full(len(sizes), totals.sum()),
            "shard_distinct": np.full(len(sizes), np.count_nonzero(totals)),
        }
    )


def _score_block(
    block_table: pa.Table,
    responses: pa.Table,
    smoothing: SmoothingParams,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    [row] = block_table.to_pylist()
    block = TokenBlock(row["texts"])
    ngrams = [block.grams(length) for length in range(1, smoothing.order + 1)]
    totals = decode_varints(
        responses.sort_by([("length", "ascending"), ("shard", "ascending")])["counts"]
    )
    counts = np.split(totals, np.cumsum([len(level.keys) for level in ngrams[:-1]]))

    token_ids = ngrams[0].at
    pseudo_count = smoothing.pseudo_count
    unigram_probs = (counts[0] + pseudo_count) / (
        train_tokens + pseudo_count * (vocab_size + 1)
    )
    log_probs = BackoffAutomaton(ngrams, counts, unigram_probs, smoothing).traverse(
        token_ids
    )
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "held_out": ~np.array(row["training"]),
            "n_tokens": block.counts,
            "n_known": reduce_segments(np.add, counts[0][token_ids] > 0, block.bounds),
            "train_tokens": np.full(len(block.counts), train_tokens),
            "base_score": reduce_segments(
                np.add, np.log10(unigram_probs)[token_ids], block.bounds
            ),
            "score": reduce_segments(np.add, log_probs, block.bounds),
        }
    )
