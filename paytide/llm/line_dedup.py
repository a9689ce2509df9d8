"""Corpus-wide near-duplicate line removal using an exact set-similarity join.

Each line's words are sorted by ascending frequency. Similar lines must then share one of their first
few words (prefix filter), at a position that leaves enough words to reach the threshold (positional
filter), and have similar sizes (length filter); see Xiao et al., 2008. A parity sketch prunes most
remaining false positives, and the rest are verified on their word sets. No filter drops a true match.

One earlier match is enough to remove a line. Lines are therefore blocked on the last tokens of their
prefixes, and large blocks are first matched with a semi join, which stops at the first match and does
not enumerate pairs. A line with many matches is almost always resolved there (flagged ``settled``), so
the full join only has to find matches for the remaining lines. Everything runs as Spark SQL.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import pairwise, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    array_size,
    bit_count,
    bit_or,
    bit_xor,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from paytide.functions.choices import any_of
from paytide.llm.staging import checkpointed, setting, settle
from paytide.llm.text import WHITESPACE_BYTES
from paytide.session import with_columns_evaluated_once

# A token is a word hash with the word's frequency level (log count) in the top bits. Counter and token
# collisions only affect performance, since the join is exact under any consistent word order.
_LEVEL_BITS = 6
_LEVELS_PER_DOUBLING = 2
_HASH_BITS = 32 - _LEVEL_BITS
_MIN_LEVEL = -(2 ** (_LEVEL_BITS - 1))
# For tokens at least this frequent, the join key also separates size bands and avoids pairing two settled lines.
_COMMON_TOKEN = 256
_MIN_BAND_RATIO = 1.25
_LANE_STEP = 0x9E3779B1
_PARTITIONS_PER_COUNT = 8
_BLOCKING_KEYS_PER_LINE = 3
_LARGE_BLOCK_THRESHOLD = 16
# Number of 32-bit cells in the Bloom filter for line lookups. Saturation only lets more lines reach the join.
_SIEVE_CELLS = 2**17
# The parity sketch has 64 bits, or 128 for lines with at least this many distinct words.
_LONG_LINE_THRESHOLD = 64
_WHITESPACE_CHARS = WHITESPACE_BYTES.decode()
# Spark's fast aggregation hash map holds 2**16 keys by default, which is fewer than the number of word counters.
_FAST_HASH_MAP_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit", "20"

_LINE_KEYS = ["doc_id", "place"]
_OTHER_LINE_KEYS = ["other_doc_id", "other_place"]

# Every field of a shuffled row takes eight bytes, so small fields are packed into one long. A string has fewer
# than 2**31 bytes, so the word count of any line fits in 30 bits.
_MAX_WORDS = 2**30 - 1
_PACK_EXPR = "(size << 33) | (reach << 3) | (int(indexed) << 2) | (int(probes) << 1) | int(settled)"
_UNPACK_EXPRS = {
    "size": "{} >> 33",
    "reach": f"({{}} >> 3) & {_MAX_WORDS}",
    "indexed": "({} & 4) != 0",
    "probes": "({} & 2) != 0",
    "settled": "({} & 1) != 0",
}


def remove_similar_lines(
    documents: DataFrame, min_percent: int = 80, rarity_bits: int = 20, slices: int = 3
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least ``min_percent`` with an earlier line.

    Lines are split on ``\\n`` and ordered by ``doc_id`` and line number. An earlier line counts as a match
    even if it is itself removed. Words are split on ASCII whitespace and lowercased. Word frequencies over
    the distinct lines are tracked in ``2**rarity_bits`` counters, and the join runs in ``slices`` sequential
    passes to reduce peak disk usage; neither setting affects the result. Returns ``doc_id``, the
    remaining ``text``, ``n_lines``, ``n_removed`` and ``removed_lines`` (zero-based line numbers).

    Blank lines are always kept. A null text stays null and has zero lines. Rows with a null id pass
    through unchanged and never cause a removal. Duplicate rows get identical results, and different
    texts with the same id are ordered by hash. Empty input produces empty output.
    """
    if not 0 < min_percent <= 100 or rarity_bits < _LEVEL_BITS:
        raise ValueError(
            f"min_percent must lie between 1 and 100, and rarity_bits be at least {_LEVEL_BITS}"
        )
    texts = documents.select("doc_id", "text")
    lines = _explode_lines(texts)
    first_occurrences = lines.groupBy(xxhash64("line"), "line").agg(
        F.min(struct(*_LINE_KEYS)).alias("first")
    )
    hashed = checkpointed(
        first_occurrences.select(
            "first.*", transform(_words("line"), lambda w: F.hash(w)).alias("hashes")
        )
    )
    tokenized = _with_sorted_tokens(
        hashed, _build_rarity_table(hashed, rarity_bits), rarity_bits
    )
    distinct_lines = settle(_with_prefixes(tokenized, min_percent))

    block_matches = settle(_match_in_large_blocks(distinct_lines, lines, min_percent))
    flagged_lines = _with_settled_flag(distinct_lines, block_matches)
    pairs_by_slice = [
        settle(_find_candidate_pairs(flagged_lines, min_percent, part, slices))
        for part in range(slices)
    ]
    join_matches = _verify_candidate_pairs(
        reduce(DataFrame.union, pairs_by_slice), lines, min_percent
    )
    return _rebuild_texts(
        texts,
        distinct_lines.select(_LINE_KEYS),
        block_matches.union(settle(join_matches)),
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line. ``place`` packs the text hash and line number, 32 bits each."""
    hashed_texts = texts.filter(col("doc_id").isNotNull()).withColumn(
        "text_hash", F.hash("text").cast("long")
    )
    lines = hashed_texts.select(
        "doc_id", "text_hash", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    line_position = shiftleft("text_hash", 32) + col("line_no")
    return lines.filter(_has_word(col("line"))).select(
        "doc_id", line_position.alias("place"), "line"
    )


def _has_word(line: Column) -> Column:
    """Check whether a line is non-blank. Most lines short-circuit on their first character."""
    return (line > "!") | (btrim(line, lit(_WHITESPACE_CHARS)) != "")


def _pieces(line_col: str) -> Column:
    """Lowercase a line and split it on whitespace, using a regex replace only for whitespace other than spaces."""
    text = col(line_col)
    has_other_whitespace = any_of(
        text.contains(char) for char in sorted(set(_WHITESPACE_CHARS) - set(" \n"))
    )
    normalized = when(
        has_other_whitespace, regexp_replace(text, f"[{_WHITESPACE_CHARS}]+", " ")
    ).otherwise(text)
    return split(lower(normalized), " ")


def _words(line_col: str) -> Column:
    """Return the distinct lowercased words of a line."""
    return array_except(_pieces(line_col), lit([""]))


def _table(cells: DataFrame, size: int) -> Column:
    """Build a lookup array of ``size`` integers by XORing ``bits`` per ``cell``. It is sent to each task once."""
    zero_cells = cells.sparkSession.range(size).select("id", lit(0))
    merged = (
        cells.union(zero_cells)
        .groupBy("cell")
        .agg(bit_xor("bits").cast("long").alias("bits"))
    )
    sorted_cells = sort_array(collect_list(shiftleft("cell", 32) + col("bits")))
    values = transform(
        sorted_cells, lambda value: shiftright(shiftleft(value, 32), 32).cast("int")
    )
    return settle(merged.agg(values.alias("values"))).scalar()


def _bloom_filter_condition(lookup_df: DataFrame, *keys: list[str]) -> Column:
    """Build a fixed-size Bloom filter predicate for rows matching ``lookup_df`` on ``keys``, with few false positives."""

    def cell_index(key_hash: Column) -> Column:
        return shiftrightunsigned(key_hash, 5) % _SIEVE_CELLS

    key_hashes = [F.hash(*key) for key in keys]
    one = lit(1)
    hash_col = col("code")
    cells = lookup_df.select(explode(array(*key_hashes)).alias("code")).groupBy(
        cell_index(hash_col).alias("cell")
    )
    bitmap = _table(
        cells.agg(bit_or(_shift_left(one, hash_col)).alias("bits")), _SIEVE_CELLS
    )
    return ~any_of(
        get(bitmap, cell_index(key_hash)).bitwiseAND(_shift_left(one, key_hash)) == 0
        for key_hash in key_hashes
    )


def _build_rarity_table(lines: DataFrame, bits: int) -> Column:
    """Build one XOR mask per counter that replaces the top bits of a word hash with its frequency level."""
    spark = lines.sparkSession
    # A task may shuffle every counter regardless of its input size, so coalesce to several partitions per task.
    num_tasks = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_COUNT
    )
    words = lines.coalesce(
        max(num_tasks, spark.sparkContext.defaultParallelism)
    ).select(explode("hashes").alias("word"))
    counts = words.groupBy(shiftrightunsigned("word", 32 - bits).alias("cell")).count()
    level = least(
        (log2("count") * _LEVELS_PER_DOUBLING).cast("int") + _MIN_LEVEL,
        lit(~_MIN_LEVEL),
    )
    xor_mask = level.bitwiseXOR(shiftright("cell", bits - _LEVEL_BITS))
    with setting(spark, *_FAST_HASH_MAP_CONF):
        return _table(
            counts.select("cell", shiftleft(xor_mask, _HASH_BITS).alias("bits")),
            2**bits,
        )


def _with_sorted_tokens(lines: DataFrame, rarity_table: Column, bits: int) -> DataFrame:
    """Add ``tokens``, derived from each line's word ``hashes`` and sorted by ascending frequency."""

    def to_token(word_hash: Column) -> Column:
        # The lookup never misses, but Spark only uses a primitive sort on arrays with non-nullable elements.
        xor_mask = coalesce(
            get("rarity", shiftrightunsigned(word_hash, 32 - bits)), lit(0)
        )
        return xor_mask.bitwiseXOR(word_hash)

    # Catalyst inlines this column into its only use, so the table is not copied into each row.
    lines = lines.withColumn("rarity", rarity_table)
    return lines.select(
        *_LINE_KEYS, "hashes", sort_array(transform("hashes", to_token)).alias("tokens")
    )


def _has_min_frequency(token: Column, min_count: int) -> Column:
    """Check whether a token's frequency level is at least that of ``min_count`` occurrences."""
    return shiftright(token, _HASH_BITS) >= _MIN_LEVEL + int(
        math.log2(min_count) * _LEVELS_PER_DOUBLING
    )


def _with_prefixes(lines: DataFrame, min_percent: int) -> DataFrame:
    """Compute each line's ``size``, token ``prefix`` and parity sketches over all and half of its hashes.

    ``F.aggregate`` is interpreted rather than code-generated, so long lines are split by hash sign to visit each hash once.
    """
    one = lit(1).cast("long")
    zero = lit(0).cast("long")
    size = F.size("hashes").cast("long")
    prefix = F.slice(
        "tokens", 1, (floor(size * (100 - min_percent) / 100) + 1).cast("int")
    )
    sorted_with_pivot = when(
        size >= _LONG_LINE_THRESHOLD, sort_array(concat("hashes", lit([0])))
    )
    with_prefix = lines.withColumns(
        {"size": size, "prefix": prefix, "around_zero": sorted_with_pivot}
    )

    def parity_sketch(hashes: Column, initial: Column) -> Column:
        return aggregate(
            hashes,
            initial,
            lambda acc, word_hash: acc.bitwiseXOR(_shift_left(one, word_hash)),
        )

    pivot_position = array_position("around_zero", 0).cast("int")
    with_half_sketch = with_prefix.withColumn(
        "half_parities",
        parity_sketch(F.slice("around_zero", 1, pivot_position - 1), zero),
    )
    remaining_hashes = coalesce(
        F.slice("around_zero", pivot_position + 1, F.size("hashes")), "hashes"
    )
    full_sketch = parity_sketch(remaining_hashes, coalesce("half_parities", zero))
    return with_half_sketch.select(
        *_LINE_KEYS, "size", "prefix", full_sketch.alias("parities"), "half_parities"
    )


def _match_in_large_blocks(
    distinct_lines: DataFrame, lines: DataFrame, min_percent: int
) -> DataFrame:
    """Return lines with an earlier match in a large block, blocking on adjacent token pairs at the end of the prefix.

    Edits mostly introduce rare words, which sort before those tokens. A block (``family``) is no larger
    than the count of its rarer token, so blocks with a rare token are skipped.
    """

    def blocking_key(token: Column, prev_token: Column) -> Column:
        return when(
            _has_min_frequency(coalesce(prev_token, token), _LARGE_BLOCK_THRESHOLD),
            xxhash64(token, prev_token),
        )

    last_tokens = [
        try_element_at("prefix", lit(-offset))
        for offset in range(1, _BLOCKING_KEYS_PER_LINE + 2)
    ]
    blocking_keys = array(*starmap(blocking_key, pairwise(last_tokens)))
    entries = (
        distinct_lines.withColumn("family", explode(blocking_keys))
        .dropna(subset="family")
        .drop("prefix")
    )
    large_blocks = settle(
        entries.groupBy("family").count().filter(col("count") >= _LARGE_BLOCK_THRESHOLD)
    )
    members = _with_line_text(
        settle(entries.join(large_blocks, "family", "left_semi")), lines
    )
    members = settle(members.withColumn("words", _words("line")).drop("line"))
    common_words = array_intersect("words", "other_words")
    sizes = col("size") + col("other_size")
    is_match = (
        _is_later_line()
        & _passes_candidate_filters(min_percent)
        & _meets_jaccard_threshold(common_words, sizes, min_percent)
    )
    matched = members.join(
        _prefix_columns_with_other(members),
        (col("family") == col("other_family")) & is_match,
        "left_semi",
    )
    return matched.select(_LINE_KEYS).distinct()


def _with_settled_flag(distinct_lines: DataFrame, settled: DataFrame) -> DataFrame:
    """Flag already matched lines as ``settled``. Only lines that pass a Bloom filter are shuffled."""
    maybe_settled = _bloom_filter_condition(settled, _LINE_KEYS)
    candidates = distinct_lines.filter(maybe_settled).join(
        settled.withColumn("settled", lit(True)), _LINE_KEYS, "left"
    )
    return (
        distinct_lines.filter(~maybe_settled)
        .withColumn("settled", lit(False))
        .unionByName(settle(candidates.fillna(False)))
    )


def _entries(lines: DataFrame, min_percent: int, part: int, slices: int) -> DataFrame:
    """Build the inverted index entries for the prefix tokens in one slice, partitioned by join ``key``.

    An entry ``probes`` for lines of equal or smaller size, is ``indexed`` for lines of equal or larger size, or both.
    ``reach`` is the size of the largest line it can match if this is their first common token.
    """
    entries = lines.select("*", posexplode("prefix").alias("position", "token"))
    token = col("token").cast("long")
    size = col("size")
    is_settled = col("settled")
    max_match_size = expr(
        f"least({100 + min_percent} * (size - position) div {min_percent} - size, {_MAX_WORDS})"
    )
    entries = entries.filter(pmod("token", slices) == part).withColumn(
        "reach", max_match_size
    )

    # For a frequent token, a line probes only its own size band, and is also indexed in the next if its reach extends there.
    # A band is at least twice as wide as any reach. Settled lines probe a sub-key (lane) that indexes only unsettled lines.
    is_frequent = _has_min_frequency(token, _COMMON_TOKEN)
    band_ratio = max((100 / min_percent) ** 2, _MIN_BAND_RATIO)
    bands = {
        f"{name}_band": when(is_frequent, floor(log(band_ratio, name))).otherwise(0)
        for name in ("size", "reach")
    }
    lanes = when(is_frequent, lit([0, 1, 2, 3])).otherwise(lit([0]))
    entries = entries.withColumns(bands).withColumn("lane", explode(lanes))

    band = expr("size_band + (lane >> 1)")
    is_settled_lane = expr("(lane & 1) = 1")
    is_probe = (band == col("size_band")) & (
        is_settled_lane == (is_frequent & is_settled)
    )
    is_indexed = (
        (band <= col("reach_band"))
        & (size <= col("reach"))
        & ~(is_settled_lane & is_settled)
    )
    # Radix sort makes one pass per byte, so keys are limited to four bytes. Key collisions only affect performance.
    join_key = (
        token + (2 * band + is_settled_lane.cast("long")) * _LANE_STEP
    ).bitwiseAND(2**32 - 1)
    entries = entries.withColumns(
        {"key": join_key, "probes": is_probe, "indexed": is_indexed}
    ).filter("probes OR indexed")
    # Neither column is ever null. Making them non-nullable avoids a null check in the join that would recompute both.
    join_key = coalesce("key", lit(0)).alias("key")
    packed = coalesce(expr(_PACK_EXPR), lit(0)).alias("packed")
    return entries.select(
        join_key, *_LINE_KEYS, "parities", "half_parities", packed
    ).repartition("key")


def _filter_by_role(entries: DataFrame, role: str) -> DataFrame:
    """Keep entries with the given role. Unlike a filter, a generator is not pushed down, so all roles reuse one shuffle."""
    singleton_or_null = when(expr(_UNPACK_EXPRS[role].format("packed")), lit([True]))
    return entries.withColumn(role, explode(singleton_or_null)).drop(role)


def _find_candidate_pairs(
    lines: DataFrame, min_percent: int, part: int, slices: int
) -> DataFrame:
    """Pair each unsettled line with the earlier lines that share a prefix token in this slice and pass all filters."""
    entries = _entries(lines, min_percent, part, slices)
    probe_side = _filter_by_role(entries, "probes")
    index_side = _prefix_columns_with_other(_filter_by_role(entries, "indexed"))
    unpacked = {
        f"{side}{name}": expr(template.format(f"{side}packed"))
        for name, template in _UNPACK_EXPRS.items()
        for side in ("", "other_")
    }
    joined = probe_side.join(index_side, col("key") == col("other_key")).withColumns(
        unpacked
    )

    # Most joined rows fail the size checks, so those run first and use no arithmetic.
    size = col("size")
    other_size = col("other_size")
    pairs = joined.filter(
        size.between(other_size, col("other_reach"))
        & (other_size <= col("reach"))
        & _passes_candidate_filters(min_percent)
        & ((other_size < size) | _is_later_line())
        & ~when(_is_later_line(), col("settled")).otherwise(col("other_settled"))
    )
    pair_keys = struct(*_LINE_KEYS), struct(
        *(col(other).alias(name) for other, name in zip(_OTHER_LINE_KEYS, _LINE_KEYS))
    )
    ordered = pairs.withColumns(
        {
            "later": greatest(*pair_keys),
            "earlier": least(*pair_keys),
            "sizes": size + other_size,
        }
    )
    return (
        ordered.select("later.*", "earlier.*", "sizes")
        .toDF(*_LINE_KEYS, *_OTHER_LINE_KEYS, "sizes")
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, min_percent: int
) -> DataFrame:
    """Return the later line of each pair whose word sets meet the Jaccard threshold."""
    texts = settle(
        _with_line_text(
            settle(
                pairs.select(_LINE_KEYS)
                .union(pairs.select(_OTHER_LINE_KEYS))
                .distinct()
            ),
            lines,
        )
    )
    pairs_with_text = (
        pairs.distinct()
        .join(texts, _LINE_KEYS)
        .join(_prefix_columns_with_other(texts), _OTHER_LINE_KEYS)
    )
    common_words = array_remove(
        array_intersect(_pieces("line"), _pieces("other_line")), ""
    )
    evaluated = with_columns_evaluated_once(
        pairs_with_text,
        {"is_match": _meets_jaccard_threshold(common_words, col("sizes"), min_percent)},
    )
    return evaluated.filter("is_match").select(_LINE_KEYS).distinct()


def _with_line_text(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Join the line text onto ``df``. A Bloom filter avoids splitting most other documents and shuffling most other lines."""
    return df.join(
        lines.filter(_bloom_filter_condition(df, ["doc_id"], _LINE_KEYS)), _LINE_KEYS
    )


def _prefix_columns_with_other(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{name}" for name in rows.columns))


def _shift_left(value: Column, num_bits: Column) -> Column:
    """Shift ``value`` left by ``num_bits`` modulo its bit width."""
    return call_function("shiftleft", value, num_bits)


def _is_later_line() -> Column:
    return expr(
        "doc_id > other_doc_id OR doc_id = other_doc_id AND place > other_place"
    )


def _passes_candidate_filters(min_percent: int) -> Column:
    """Apply the length and parity filters. Each differing parity bit implies a word found in only one of the lines."""
    full_xor, half_xor = (
        col(name).bitwiseXOR(col(f"other_{name}"))
        for name in ("parities", "half_parities")
    )
    hamming_distance = coalesce(
        bit_count(half_xor) + bit_count(full_xor.bitwiseXOR(half_xor)),
        bit_count(full_xor),
    )
    passes_parity = (100 + min_percent) * hamming_distance <= (100 - min_percent) * (
        col("size") + col("other_size")
    )
    return passes_parity & (
        100 * least("size", "other_size")
        >= min_percent * greatest("size", "other_size")
    )


def _meets_jaccard_threshold(
    common_words: Column, sizes: Column, min_percent: int
) -> Column:
    """Check whether two lines meet the Jaccard threshold, given their common words and the sum of their ``sizes``."""
    return (100 + min_percent) * F.size(common_words).cast(
        "long"
    ) >= min_percent * sizes


def _rebuild_texts(
    texts: DataFrame, first_occurrences: DataFrame, matched: DataFrame
) -> DataFrame:
    """Rebuild each text from its blank lines and the ``first_occurrences`` that are not in ``matched``."""
    flagged_lines = first_occurrences.withColumn("matched", lit(False)).union(
        matched.withColumn("matched", lit(True))
    )
    text_keys = {
        "kept_id": col("doc_id"),
        "text_hash": shiftright("place", 32).cast("int"),
    }
    line_no = col("place").bitwiseAND(2**32 - 1).cast("int")
    kept_line_nos = array_except(
        collect_list(line_no), collect_list(when(col("matched"), line_no))
    )
    # Repartition first: a text's lines are spread across partitions, so map-side aggregation would combine very little.
    kept_by_text = (
        flagged_lines.withColumns(text_keys)
        .repartition(*text_keys)
        .groupBy(*text_keys)
        .agg(kept_line_nos.alias("kept"))
    )
    joined = texts.join(
        kept_by_text,
        (col("doc_id") == col("kept_id")) & (F.hash("text") == col("text_hash")),
        "left",
    )
    with_lines = joined.select(
        "doc_id", "text", "kept", split("text", "\n").alias("lines")
    )

    lines = col("lines")
    non_blank_line_nos = array_compact(
        transform(lines, lambda line, i: when(_has_word(line), i))
    )
    removed_line_nos = when(
        col("doc_id").isNotNull(),
        array_except(non_blank_line_nos, coalesce("kept", array())),
    )
    with_removed = with_lines.withColumn(
        "removed_lines", coalesce(removed_line_nos, array())
    )
    remaining_line_nos = array_except(
        sequence(lit(0), array_size(lines) - 1), "removed_lines"
    )
    deduplicated_text = array_join(
        transform(remaining_line_nos, lambda i: lines[i]), "\n"
    )
    return with_removed.select(
        "doc_id",
        when(F.size("removed_lines") > 0, deduplicated_text)
        .otherwise(col("text"))
        .alias("text"),
        coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )
