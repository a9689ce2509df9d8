"""Iterative, outlier-resistant growth statistics.

Each method iterates over one series until convergence or for a fixed number of passes. Series are
independent, so the loop runs inside each task instead of launching one Spark job per iteration.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from paytide.functions.fiscal import fiscal_month, month_index
from paytide.functions.numeric import to_hundredths, safe_ratio
from paytide.operators.batched import apply_to_series, equal_length_blocks
from paytide.operators.series import MARKET_KEY, Keys
from paytide.operators.zscores import MARGIN


def iterative_zscore_trim(
    series: DataFrame, keys: Keys = MARKET_KEY, z_threshold: float = 3.0
) -> DataFrame:
    """Sigma-clip growth, trimming outliers until an iteration finds none.

    A single unit error can inflate a series' standard deviation enough to mask every other anomaly.
    The final mean and standard deviation cover only inliers; ``final_z`` scores all months against them.
    """
    growth = col("volume_mom_pct")
    monthly_growth = series.select(*keys, "report_month", growth).dropna(
        subset="volume_mom_pct"
    )
    output_cols = ["removed_in_round", "final_mean", "final_stddev"]
    trimmed = apply_to_series(
        monthly_growth,
        keys,
        [to_hundredths(growth)],
        partial(_trim_outliers, limit=z_threshold + MARGIN),
        output_cols,
    )
    return trimmed.withColumns(
        {
            "removed_in_round": col("removed_in_round").cast("int"),
            "final_z": safe_ratio(growth - col("final_mean"), col("final_stddev")),
        }
    )


def seasonal_median_polish(
    series: DataFrame, keys: Keys = MARKET_KEY, passes: int = 10
) -> DataFrame:
    """Decompose growth into a year effect, a seasonal effect and a residual using Tukey's median polish."""
    month = col("report_month")
    monthly_growth = series.select(
        *keys, month, "financial_year", "volume_mom_pct"
    ).dropna(subset="volume_mom_pct")
    season = fiscal_month(month)
    input_cols = [col("volume_mom_pct"), month_index(month) - season, season]
    output_cols = ["year_effect", "season_effect", "residual"]
    return apply_to_series(
        monthly_growth,
        keys,
        input_cols,
        partial(_median_polish, passes=passes),
        output_cols,
    )


def _trim_outliers(block: np.ndarray, limit: float) -> np.ndarray:
    """Sigma-clip each series in integer hundredths, so equal values have exactly zero standard deviation."""
    growth = block[:, :, 0]
    removed_in_round = np.full(growth.shape, np.nan)
    iteration = 0
    while True:
        iteration += 1
        is_inlier = np.isnan(removed_in_round)
        count = is_inlier.sum(axis=1, keepdims=True)
        with np.errstate(invalid="ignore"):
            mean = (growth * is_inlier).sum(axis=1, keepdims=True) / count
            abs_deviation = np.abs(growth - mean) * is_inlier
            stddev = np.sqrt(
                (abs_deviation**2).sum(axis=1, keepdims=True) / (count - 1)
            )
        is_outlier = abs_deviation > limit * stddev
        if not is_outlier.any():
            return np.stack(
                np.broadcast_arrays(removed_in_round, mean / 100, stddev / 100), axis=2
            )
        removed_in_round[is_outlier] = iteration


def _median_polish(block: np.ndarray, passes: int) -> np.ndarray:
    residual = block[:, :, 0].flatten()
    effects = np.zeros((2, len(residual)))
    groups_by_factor = [
        _groups_within_series(block[:, :, factor_index]) for factor_index in (1, 2)
    ]
    for _ in range(passes):
        for effect, groups in zip(effects, groups_by_factor):
            for indices in groups:
                sorted_residuals = np.sort(residual[indices], axis=1)
                group_size = indices.shape[1]
                median = (
                    sorted_residuals[:, [(group_size - 1) // 2]]
                    + sorted_residuals[:, [group_size // 2]]
                ) / 2
                residual[indices] -= median
                effect[indices] += median
    return np.column_stack([*effects, residual]).reshape(block.shape)


def _groups_within_series(labels: np.ndarray) -> list[np.ndarray]:
    """Return matrices of flat indices, with one matrix row per (series, label) group."""
    group_ids = (
        labels + np.arange(len(labels))[:, None] * (np.ptp(labels) + 1)
    ).ravel()
    sort_order = np.argsort(group_ids, kind="stable")
    return [
        sort_order[indices]
        for indices in equal_length_blocks(np.unique_counts(group_ids).counts)
    ]
