"""Model training and batch inference jobs. Trained models are persisted as tables."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, when

from paytide.functions.fraud import tag_fraud_type
from paytide.operators import classifier, forecast, peers
from paytide.operators.anomalies import (
    CONTAMINATION,
    SCALED_FEATURES,
    pooled_threshold,
    with_anomaly_flags,
)
from paytide.operators.forest import ForestSettings, fit_forests, forest_scorer
from paytide.operators.payments import PAYMENT_FEATURES, payment_features
from paytide.operators.series import MONTH_KEY
from paytide.session import literal_table, run_concurrently, stage
from paytide.sources.store import Snapshot, Store, publish

logger = logging.getLogger(__name__)

MONTH_FOREST = "month_forest"
PAYMENT_FORESTS = "payment_forests"
CLASSIFIER_TABLES = ("fraud_phrase_weights", "fraud_label_weights")
FRAUD_PREDICTIONS = "fraud_predictions"
PEER_GROUP_MEANS = "peer_group_means"
PEER_GROUPS = "peer_groups"
BACKTEST = "volume_backtest"


def train_month_forest(
    scaled_df: DataFrame, model_path: str, settings: ForestSettings = ForestSettings()
) -> Store:
    """Train and save a single isolation forest on the standardized monthly features of all markets."""
    forest = fit_forests(scaled_df, SCALED_FEATURES, MONTH_KEY, settings=settings)
    return publish(model_path, {MONTH_FOREST: forest})


def score_months(
    scaled_df: DataFrame, model_path: str, contamination: float = CONTAMINATION
) -> DataFrame:
    """Score standardized monthly features with the saved forest and flag the lowest scores across all markets."""
    forest = Store(scaled_df.sparkSession, model_path).read(MONTH_FOREST)
    scored_df = stage(
        scaled_df.transform(forest_scorer(forest, SCALED_FEATURES)).drop(
            *SCALED_FEATURES
        )
    )
    threshold = lit(pooled_threshold(scored_df, contamination)).cast("double")
    return with_anomaly_flags(scored_df, threshold).drop("anomaly_score")


def train_payment_forests(
    payments: DataFrame, model_path: str, settings: ForestSettings = ForestSettings()
) -> Store:
    """Train and save one isolation forest per payment system, using amount, hour and delay as features."""
    return _save_payment_forests(payment_features(payments), model_path, settings)


def score_payments(payments: DataFrame, model_path: str) -> DataFrame:
    """Deduplicate payments and score each with the saved forest for its payment system."""
    return _score_payment_features(payment_features(payments).distinct(), model_path)


def find_payment_outliers(
    payments: DataFrame, model_path: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Combine ``train_payment_forests`` and ``score_payments``, scanning the payments only once."""
    features_df = stage(payment_features(payments).distinct())
    _save_payment_forests(features_df, model_path, settings)
    return _score_payment_features(features_df, model_path)


def train_fraud_classifier(
    articles: DataFrame, model_path: str, test_start_date: date
) -> Store:
    """Train on labelled articles scraped before ``test_start_date`` and classify all headlines.

    The remaining labelled articles form the test set. Test accuracy of the model and of the keyword
    baseline is recorded in the store metadata under ``fraud_predictions``.
    """
    label = col("reviewed_type")
    split = when(label.isNull(), "unlabelled").when(
        col("scraped_at").cast("date") < test_start_date, "train"
    )
    dataset_df = articles.select(
        "article_id",
        split.otherwise("test").alias("data_split"),
        label,
        tag_fraud_type(col("headline")).alias("keyword_type"),
        "headline",
    )
    accuracy_metrics = [
        avg(
            when(
                col("data_split") == "test", (col(prediction_col) == label).cast("int")
            )
        ).alias(name)
        for name, prediction_col in (
            ("model_accuracy", "predicted_type"),
            ("keyword_accuracy", "keyword_type"),
        )
    ]
    model = classifier.train_classifier(dataset_df.filter(col("data_split") == "train"))
    store = Store(articles.sparkSession, model_path)
    with store.revise() as txn:
        run_concurrently(
            store.spark,
            [partial(txn.replace, *item) for item in zip(CLASSIFIER_TABLES, model)],
        )
        predictions_df = classifier.classify(dataset_df, _load_classifier(txn))
        txn.notes[FRAUD_PREDICTIONS] = txn.replace(
            FRAUD_PREDICTIONS, predictions_df, measures=accuracy_metrics
        )
    logger.info("%s: %s", FRAUD_PREDICTIONS, store.notes[FRAUD_PREDICTIONS])
    return store


def predict_fraud_types(articles: DataFrame, model_path: str) -> DataFrame:
    """Return the ``predicted_type`` for each ``article_id`` that has a headline."""
    model = _load_classifier(Store(articles.sparkSession, model_path))
    return classifier.classify(articles.select("article_id", "headline"), model)


def find_peer_groups(
    system_figures: DataFrame, model_path: str, num_clusters: int = peers.PEER_GROUPS
) -> Store:
    """Cluster markets by payment mix and save the cluster assignments and centroids."""
    assignments_df, centroids = peers.cluster_mixes(
        stage(peers.payment_mix(system_figures)), num_clusters
    )
    centroids_df = literal_table(
        assignments_df.sparkSession,
        list(enumerate(centroids)),
        "cluster_no int, mean_mix array<double>",
    )
    return publish(
        model_path, {PEER_GROUPS: assignments_df, PEER_GROUP_MEANS: centroids_df}
    )


def backtest_volume_forecast(monthly_figures: DataFrame, output: str) -> Store:
    """Save backtest forecasts for the latest three months and record the median errors in the store metadata."""
    store = Store(monthly_figures.sparkSession, output)
    with store.revise() as txn:
        txn.replace(BACKTEST, forecast.backtest_forecast(monthly_figures))
        txn.notes[BACKTEST] = dict(forecast.median_errors(txn.read(BACKTEST)).collect())
    logger.info("Median relative errors: %s", store.notes[BACKTEST])
    return store


def _save_payment_forests(
    features_df: DataFrame, model_path: str, settings: ForestSettings
) -> Store:
    forests = fit_forests(
        features_df, PAYMENT_FEATURES, ["payment_id"], ["payment_system"], settings
    )
    return publish(model_path, {PAYMENT_FORESTS: forests})


def _score_payment_features(features_df: DataFrame, model_path: str) -> DataFrame:
    forests = Store(features_df.sparkSession, model_path).read(PAYMENT_FORESTS)
    return features_df.transform(
        forest_scorer(forests, PAYMENT_FEATURES, ["payment_system"])
    ).drop("mean_path_length")


def _load_classifier(snapshot: Snapshot) -> classifier.Classifier:
    return classifier.Classifier(*map(snapshot.read, CLASSIFIER_TABLES))
