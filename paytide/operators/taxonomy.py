"""Tag headlines using an analyst-maintained rules table.

A rule matches when one of its keywords is a case-insensitive literal substring of the headline. The
matching rule with the lowest ``priority`` value takes precedence.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    count_distinct,
    explode,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    when,
)

from paytide.functions.choices import first_match
from paytide.functions.fraud import NOT_FRAUD, tag_fraud_type
from paytide.operators.picking import keep_first
from paytide.session import stage

# Taxonomies with up to this many keywords are inlined as a column expression; larger ones use a join.
MAX_INLINE_KEYWORDS = 500

_ANCHOR_LENGTH = 4
_MATCH_TYPE = "struct<fraud_type: string, keyword: string>"


def retag_with_taxonomy(
    articles: DataFrame, taxonomy: DataFrame, max_inline: int = MAX_INLINE_KEYWORDS
) -> DataFrame:
    """Return each article's fraud type under the built-in keywords and the taxonomy, with the matched keyword."""
    keywords = (
        taxonomy.select(
            "priority",
            "fraud_type",
            posexplode("keywords").alias("position", "keyword"),
        )
        .filter(col("keyword") != "")
        .select(
            "priority",
            "position",
            "fraud_type",
            "keyword",
            lower("keyword").alias("needle"),
        )
    )
    headlines = articles.select(
        "article_id", "headline", lower("headline").alias("lowered")
    )
    keyword_rows = keywords.limit(max_inline + 1).collect()
    matched = (
        _match_inline(headlines, keyword_rows)
        if len(keyword_rows) <= max_inline
        else _match_by_join(headlines, keywords)
    )

    return matched.select(
        "article_id",
        tag_fraud_type(col("headline")).alias("old_type"),
        coalesce("hit.fraud_type", lit(NOT_FRAUD)).alias("new_type"),
        col("hit.keyword").alias("matched_keyword"),
        "rules_matched",
    ).withColumn("is_changed", col("old_type") != col("new_type"))


def _match_inline(headlines: DataFrame, keywords: list[Row]) -> DataFrame:
    """Match using column expressions. Keywords are indexed by precedence; each rule yields its first matching index."""
    keywords = sorted(keywords)
    first_match_indices = [
        first_match(
            (col("lowered").contains(keyword.needle), index)
            for index, keyword in rule_keywords
        )
        for _, rule_keywords in groupby(
            enumerate(keywords), key=lambda indexed_keyword: indexed_keyword[1].priority
        )
    ]
    match_lookup = array(
        *(struct(lit(row.fraud_type), lit(row.keyword)) for row in keywords)
    )
    return headlines.withColumn(
        "hits", array_compact(array(*first_match_indices).cast("array<int>"))
    ).withColumns(
        {
            "hit": get(match_lookup.cast(f"array<{_MATCH_TYPE}>"), array_min("hits")),
            "rules_matched": size("hits"),
        }
    )


def _match_by_join(headlines: DataFrame, keywords: DataFrame) -> DataFrame:
    """Join headlines to candidate keywords on an n-gram blocking key, then verify the full substring match.

    A keyword's blocking key (``anchor``) is its character n-gram shared by the fewest other keywords,
    so a common prefix does not join a headline to every keyword that starts with it.
    """
    keyword_ngrams = when(
        F.length("needle") > _ANCHOR_LENGTH, _char_ngrams("needle", _ANCHOR_LENGTH)
    ).otherwise(array("needle"))
    candidate_anchors = keywords.withColumn(
        "anchor", explode(array_distinct(keyword_ngrams))
    )
    candidates_with_counts = candidate_anchors.join(
        candidate_anchors.groupBy("anchor").count(), "anchor"
    )
    keyword_anchors = stage(
        keep_first(
            candidates_with_counts, ["priority", "position"], ["count", "anchor"]
        )
    )
    anchor_lengths = keyword_anchors.agg(collect_set(F.length("anchor"))).first()[0]
    headline_ngrams = concat(
        *(_char_ngrams("lowered", length) for length in anchor_lengths)
    )
    matches = (
        headlines.select(
            "article_id", explode(array_distinct(headline_ngrams)).alias("anchor")
        )
        .join(keyword_anchors, "anchor")
        .join(headlines, "article_id")
        .filter(contains("lowered", "needle"))
        .groupBy("article_id")
        .agg(
            min_by(
                struct("fraud_type", "keyword"), struct("priority", "position")
            ).alias("hit"),
            count_distinct("priority").cast("int").alias("rules_matched"),
        )
    )
    return headlines.join(matches, "article_id", "left").fillna(0, "rules_matched")


def _char_ngrams(column: str, length: int) -> Column:
    return regexp_extract_all(column, lit(f"(?s)(?=(.{{{length}}}))"), 1)
