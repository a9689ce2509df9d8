"""Z-scores of volume growth within each series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    rint,
    signum,
    stddev_samp,
    try_divide,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

from paytide.functions.labels import Z_THRESHOLD
from paytide.functions.numeric import to_hundredths, safe_ratio
from paytide.operators.series import MARKET_KEY, Keys, series_window

# Floating-point tolerance for comparing an unrounded statistic with a threshold.
MARGIN = 1e-9

# Rounding ties and two-decimal thresholds are all multiples of 1/200.
_ROUNDING_STEPS_PER_UNIT = 200
_BOUNDARY_TOLERANCE = 1e-6


def with_zscores(series: DataFrame, keys: Keys = MARKET_KEY) -> DataFrame:
    """Add ``avg_growth``, ``stddev_growth`` and ``z_hundredths``, computed over each series' full history.

    ``z_hundredths`` is 100 times the z-score of ``volume_mom_pct``, and is safe to round or to
    compare with a two-decimal threshold. Short series can fall exactly on such boundaries (three
    equal months and a different fourth give exactly 1.5) and series with an extreme outlier can fall
    very close to them, so the rare rows near a boundary are resolved with exact integer arithmetic.
    """
    full_window = Window.partitionBy(*keys)
    growth = col("_growth")
    count = col("_count")
    total = col("_total")
    moments = {
        "_count": F.count(growth).over(full_window),
        "_total": F.sum(growth).over(full_window),
        "_squares": try_sum(_to_exact_decimal(growth) * _to_exact_decimal(growth)).over(
            full_window
        ),
        "_spread": stddev_samp(growth).over(full_window),
    }
    scaled_deviation = count * growth - total
    z_steps = (
        F.abs(try_divide(scaled_deviation, count * col("_spread")))
        * _ROUNDING_STEPS_PER_UNIT
    )
    nearest_step = rint(z_steps)

    # z^2 = scaled_deviation^2 * (n - 1) / (n * scaled_variance), with scaled_variance = n * sum(x^2) - sum(x)^2.
    scaled_variance = try_subtract(
        try_multiply(_to_exact_decimal(count), col("_squares")), _exact_square(total)
    )
    boundary_diff = try_subtract(
        try_multiply(
            _exact_square(scaled_deviation),
            _to_exact_decimal((count - 1) * _ROUNDING_STEPS_PER_UNIT**2),
        ),
        try_multiply(
            scaled_variance, _to_exact_decimal(nearest_step * nearest_step * count)
        ),
    )
    corrected_steps = when(
        F.abs(z_steps - nearest_step) < _BOUNDARY_TOLERANCE,
        nearest_step + signum(boundary_diff) * _BOUNDARY_TOLERANCE,
    )

    return (
        series.withColumn("_growth", to_hundredths(col("volume_mom_pct")))
        .withColumns(moments)
        .select(
            *series.columns,
            (safe_ratio(total, count) / 100).alias("avg_growth"),
            (col("_spread") / 100).alias("stddev_growth"),
            (signum(scaled_deviation) * coalesce(corrected_steps, z_steps) / 2).alias(
                "z_hundredths"
            ),
        )
    )


def growth_alerts(
    series: DataFrame,
    keys: Keys = MARKET_KEY,
    threshold: float = Z_THRESHOLD,
    min_history: int = 6,
) -> DataFrame:
    """Return the months whose growth is anomalous relative to the strictly earlier months of their series."""
    growth = col("volume_mom_pct")
    history_window = series_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    z_score = try_divide(
        growth - avg(growth).over(history_window),
        stddev_samp(growth).over(history_window),
    )
    return series.select(
        *keys,
        "report_month",
        growth,
        F.count(growth).over(history_window).cast("int").alias("history_months"),
        z_score.alias("z_score"),
    ).filter(
        (col("history_months") >= min_history) & (F.abs("z_score") > threshold + MARGIN)
    )


def _to_exact_decimal(integer_col: Column) -> Column:
    return integer_col.try_cast("bigint").cast("decimal(19,0)")


def _exact_square(integer_col: Column) -> Column:
    return _to_exact_decimal(integer_col) * _to_exact_decimal(integer_col)
