"""Train a document quality classifier from labels and score a corpus with its lookup tables."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from paytide.llm.additive_model import (
    AdditiveModel,
    CyclicBoostingParams,
    fit_additive_model,
)
from paytide.llm.text import to_list_array, map_text_chunks
from paytide.llm.text_features import FEATURE_NAMES, extract_text_features


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 30_000,
    boosting_params: CyclicBoostingParams = CyclicBoostingParams(),
) -> AdditiveModel:
    """Fit a model on the text of up to ``max_examples`` labelled documents, sampled by id hash.

    ``labels`` must contain ``doc_id`` and ``label_col``. Labels other than 0 or 1, and labels with a
    null or unknown id, are ignored; conflicting labels resolve to the minimum. With no labels, every
    score is 0.5. The model does not depend on row order or partitioning.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_df = documents.select("doc_id", "text").join(
        broadcast(valid_labels.orderBy(*sort_keys).limit(max_examples)), "doc_id"
    )
    features_df = map_text_chunks(
        sampled_df,
        _extract_feature_arrays,
        "features array<double>",
        keep=["doc_id", "label"],
    )
    training_table = (
        features_df.orderBy(*sort_keys, "features").limit(max_examples).toArrow()
    )
    features = (
        training_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_additive_model(
        features, training_table["label"].to_numpy(), boosting_params
    )


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of label 1) and ``predicted``, based only on the full text.

    Requires no shuffle. Every row is scored, including rows with a null or duplicate id. Null text is
    treated as empty. Empty input returns an empty DataFrame.
    """
    scored_df = map_text_chunks(
        documents,
        lambda texts: {"score": model.predict(extract_text_features(texts))},
        "score double",
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _extract_feature_arrays(texts: list[bytes]) -> dict[str, object]:
    return {
        "features": to_list_array(
            extract_text_features(texts).ravel(),
            np.full(len(texts), len(FEATURE_NAMES)),
        )
    }
