"""Tests for the additive model and the quality classifier, evaluated on held-out rows."""

import numpy as np
from pyspark.sql.functions import lit

from paytide.llm import queries
from paytide.llm.additive_model import CyclicBoostingParams, fit_additive_model
from paytide.llm.quality_classifier import score_quality, train_quality_model
from paytide.llm.text_features import FEATURE_NAMES, extract_text_features
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, read_stored_rows, table
from tests.support.compare import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_pairwise_term_learns_interaction_that_main_effects_miss():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(
            features[:4000], labels[:4000], CyclicBoostingParams(pairs=n)
        )
        for n in (0, 1)
    )
    assert list(pairwise_model.tables)[-1] == (1, 3)
    assert (
        np.mean((main_effects_model.predict(features[4000:]) >= 0.5) == labels[4000:])
        < 0.6
    )
    assert (
        np.mean((pairwise_model.predict(features[4000:]) >= 0.5) == labels[4000:])
        > 0.93
    )


def test_features_are_finite_and_independent_of_batching():
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, prose(0, 100_000), "Go go go.\nGo go go.\n#1"]
    ]
    batch_features = extract_text_features(texts)
    assert np.isfinite(batch_features).all()
    assert np.array_equal(
        batch_features, np.vstack([extract_text_features([text]) for text in texts])
    )
    last_row = dict(zip(FEATURE_NAMES, batch_features[-1]))
    assert (
        last_row["top_word_share"],
        last_row["repeated_line_share"],
        last_row["symbol_share"],
    ) == (2 / 7, 1 / 3, 1 / 22)


def test_handles_edge_case_rows_and_labels_with_capped_training_sample(spark):
    # Every third text is deliberately corrupted for the test.
    rows = [
        (n, prose(n, 60).replace(" ", " " if n % 3 else "### ")) for n in range(300)
    ]
    rows += [
        *((1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        rows[0],
        (None, "no id"),
    ]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(200)),
        (None, 1),
        (5000, 1),
        (1000, None),
        (1001, 7),
        (0, 1),
    ]
    documents = table(spark, rows)
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA).withColumn(
        "text", lit("extra")
    )
    scored_rows = score_quality(
        documents, train_quality_model(documents, labels_df, max_examples=120)
    ).collect()

    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert all(
        row.predicted == (row.doc_id % 3 > 0)
        for row in scored_rows
        if row.doc_id in range(200, 300)
    )
    retrained_model = train_quality_model(
        documents.repartition(7), labels_df.repartition(2), max_examples=120
    )
    assert_same_rows(
        score_quality(documents, retrained_model), scored_rows, tolerance=0
    )


def test_handles_empty_labels_and_empty_input(spark):
    model = train_quality_model(
        table(spark, [(1, "a")]), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert_same_rows(score_quality(table(spark, [(1, "a")]), model), [(1, 0.5, 1)])
    assert score_quality(table(spark, []), model).count() == 0


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, sample_dir).filter("held_out").collect()
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in scored_rows
                if row.doc_id in labels
            ]
        )
        > 0.97
    )
