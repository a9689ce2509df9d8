"""A naive Bayes classifier that learns fraud types from analysts' labels.

Training is a single count of n-grams by label, using the unigrams and bigrams of each headline
(the ``phrase`` column). The keyword-based fraud type is an additional feature, so the model starts
from the keyword rules and learns to correct them. The model is stored as two DataFrames, so there
is no limit on the number of labels or the vocabulary size.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    get,
    isnull,
    lit,
    log,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from paytide.functions.fraud import FRAUD_KEYWORDS, NOT_FRAUD, tag_fraud_type
from paytide.session import stage, with_columns_evaluated_once

_SMOOTHING = 0.03
# The keyword tag is weighted as this many phrases, which stabilizes the model when labelled data is scarce.
_TAG_WEIGHT = 5
_TAGS = (*FRAUD_KEYWORDS, NOT_FRAUD)
# Log-probabilities are stored as fixed-point integers so that their sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


class Classifier(NamedTuple):
    """A trained model. Label score = ``bias`` - ``per_phrase`` * in-vocabulary phrase count + sum of phrase weights."""

    phrases: DataFrame
    """The ``weight`` of each (``phrase``, ``label``) pair seen in training."""
    labels: DataFrame
    """``label``, keyword ``tag``, ``bias`` (log prior plus weighted tag log-likelihood) and ``per_phrase``."""


def train_classifier(
    training_df: DataFrame, label_col: str = "reviewed_type"
) -> Classifier:
    """Train a classifier on the rows where both ``headline`` and the label are non-null."""
    training_df = training_df.select("headline", col(label_col).alias("label")).dropna()
    phrase_counts = stage(
        _explode_phrases(training_df).groupBy("phrase", "label").count()
    )
    vocab_size = phrase_counts.select("phrase").distinct().count()
    phrase_weights = phrase_counts.select(
        "phrase", "label", _log_weight(col("count") / _SMOOTHING + 1).alias("weight")
    )

    tagged_df = training_df.select(
        "label", tag_fraud_type(col("headline")).alias("tag")
    )
    tag_counts = array(*(count_if(col("tag") == tag) for tag in _TAGS))
    label_totals = (
        tagged_df.unionByName(phrase_counts, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            count("tag").alias("headlines"),
            coalesce(F.sum("count"), lit(0)).alias("phrases"),
            map_from_arrays(lit(list(_TAGS)), tag_counts).alias("tags"),
        )
    )
    tag_likelihood = (col("tagged") + _SMOOTHING) / (
        col("headlines") + _SMOOTHING * len(_TAGS)
    )
    label_weights = label_totals.select(
        "*", explode("tags").alias("tag", "tagged")
    ).select(
        "label",
        "tag",
        (
            _log_weight(col("headlines")) + _TAG_WEIGHT * _log_weight(tag_likelihood)
        ).alias("bias"),
        _log_weight(col("phrases") / _SMOOTHING + vocab_size + 1).alias("per_phrase"),
    )
    return Classifier(phrase_weights, label_weights)


def classify(articles: DataFrame, model: Classifier) -> DataFrame:
    """Replace each non-null ``headline`` with its ``predicted_type``. The other columns must form a unique key.

    The candidate labels are those seen in training with any of the headline's phrases, plus the most likely
    label for its tag. The large join is on phrases only, which avoids a hot key shared by all headlines.
    """
    key_cols = articles.drop("headline").columns
    best_by_tag = dict(
        model.labels.groupBy("tag").agg(_best_label(col("bias"))).collect()
    )
    tag_to_label = create_map(
        *(lit(item) for tag in _TAGS for item in (tag, best_by_tag.get(tag, NOT_FRAUD)))
    )
    tagged_df = with_columns_evaluated_once(
        articles.dropna(subset="headline"), {"tag": tag_fraud_type(col("headline"))}
    )

    # Give each phrase a weight of 1 under a null label, so the same sum also counts in-vocabulary phrases.
    weights = model.phrases.union(
        model.phrases.select("phrase", lit(None), lit(1)).distinct()
    )
    evidence = (
        _explode_phrases(tagged_df)
        .join(weights, "phrase")
        .select(*key_cols, "tag", "label", "weight")
    )
    evidence = evidence.union(
        tagged_df.select(*key_cols, "tag", tag_to_label[col("tag")], lit(0))
    )
    weight_sums = evidence.groupBy(*key_cols, "tag", "label").agg(
        F.sum("weight").alias("weight")
    )
    known_count = F.sum(when(isnull("label"), col("weight")).otherwise(0)).over(
        Window.partitionBy(*key_cols)
    )
    candidates = (
        weight_sums.withColumn("known", known_count)
        .dropna(subset="label")
        .join(model.labels, ["label", "tag"], "left")
    )
    score = col("bias") - col("known") * col("per_phrase") + col("weight")
    return candidates.groupBy(*key_cols).agg(_best_label(score).alias("predicted_type"))


def _log_weight(value: Column) -> Column:
    return (log(value) * _FIXED_POINT_SCALE).cast("bigint")


def _best_label(score: Column) -> Column:
    return F.min(struct(-score, "label"))["label"]


def _explode_phrases(articles: DataFrame) -> DataFrame:
    """Explode each headline into one row per unigram or bigram, in the ``phrase`` column."""
    words = regexp_extract_all(lower("headline"), lit(r"[\p{L}\p{M}]+"), 0)
    bigram = concat("word", lit(" "), get("words", col("position") + 1))
    return (
        with_columns_evaluated_once(articles, {"words": words})
        .select("*", posexplode("words").alias("position", "word"))
        .select(*articles.columns, explode(array("word", bigram)).alias("phrase"))
        .dropna(subset="phrase")
    )
