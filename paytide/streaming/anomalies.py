"""Streaming anomaly detection on monthly figures. A late-arriving month also updates the results for later months."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from paytide.operators.anomalies import (
    FEATURES,
    anomaly_features,
    pooled_threshold,
    with_anomaly_flags,
)
from paytide.operators.forest import fit_forests, forest_scorer
from paytide.operators.reports import with_direction_and_cause
from paytide.operators.series import MARKET_KEY, MONTH_KEY, series_metrics, with_growth
from paytide.operators.zscores import growth_alerts
from paytide.session import cached, run_concurrently, stage
from paytide.sources.store import Transaction, Store
from paytide.streaming.runner import start_stream

ALERTS = "growth_alerts"
FOREST = "forest"
FIGURES_SEEN = "figures_seen"
LIVE_SCORES = "live_scores"


def start_growth_alerts(
    figures: DataFrame, events: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``growth_alerts``: the months whose growth is anomalous relative to their market's history.

    Spark's state store holds each market's figures, one row per month, and emits only the markets updated
    in a micro-batch. Their alerts are overwritten, which also removes any that no longer apply.
    """
    months = collect_set(struct("report_month", "volume_mn", "value_cr")).alias(
        "months"
    )

    def apply_batch(batch: DataFrame, txn: Transaction) -> None:
        with cached(batch) as updated_markets:
            series = with_growth(updated_markets.select("market_id", inline("months")))
            txn.upsert(
                ALERTS,
                with_direction_and_cause(growth_alerts(series), events),
                MARKET_KEY,
                cleared=updated_markets,
            )

    return start_stream(
        figures.groupBy(*MARKET_KEY).agg(months),
        location,
        apply_batch,
        interval,
        output_mode="update",
    )


def ensure_scoring_model(history: DataFrame, location: str, live_from: date) -> Store:
    """Fit and save a forest and score threshold on the months before ``live_from``, unless a model already exists.

    The features are not standardized, because a market's scale would shift with every new month.
    """
    store = Store(history.sparkSession, location)
    if FOREST in store:
        return store
    history = history.filter(col("report_month") < live_from)
    with store.revise(live_from=live_from.isoformat()) as txn:

        def train_model() -> None:
            features = stage(_build_features(history))
            txn.replace(FOREST, fit_forests(features, FEATURES, MONTH_KEY))
            scores = stage(
                features.transform(forest_scorer(txn.read(FOREST), FEATURES)).select(
                    "score"
                )
            )
            txn.notes["threshold"] = pooled_threshold(scores)

        run_concurrently(
            store.spark,
            [train_model, partial(txn.replace_keyed, FIGURES_SEEN, history, MONTH_KEY)],
        )
    return store


def score_new_months(
    figures: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_scores`` using the model that ``ensure_scoring_model`` saved at ``location``."""
    model_store = Store(figures.sparkSession, location)
    scorer = forest_scorer(model_store.read(FOREST), FEATURES)
    threshold = lit(model_store.notes["threshold"]).cast("double")
    is_live = col("report_month") >= date.fromisoformat(model_store.notes["live_from"])

    def apply_batch(batch: DataFrame, txn: Transaction) -> None:
        new_figures = batch.filter(is_live)
        features = _build_features(
            txn.with_stored(FIGURES_SEEN, new_figures, MARKET_KEY)
        ).filter(is_live)
        scores = with_anomaly_flags(scorer(features), threshold).drop(
            "mean_path_length", "anomaly_score"
        )
        run_concurrently(
            txn.spark,
            [
                partial(
                    txn.upsert,
                    LIVE_SCORES,
                    scores,
                    MARKET_KEY,
                    cleared=new_figures.select(*MARKET_KEY).distinct(),
                ),
                partial(txn.merge, FIGURES_SEEN, new_figures, MONTH_KEY, lambda df: df),
            ],
        )

    return start_stream(figures, location, apply_batch, interval)


def _build_features(figures: DataFrame) -> DataFrame:
    return anomaly_features(series_metrics(figures)).select(*MONTH_KEY, *FEATURES)
