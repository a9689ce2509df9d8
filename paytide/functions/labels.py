"""Flags, categories and display labels for reports and charts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    lower,
    regexp_replace,
    replace,
    when,
    year,
)

from paytide.functions.fiscal import month_name

ANOMALY = "ANOMALY"
NORMAL = "NORMAL"
Z_THRESHOLD = 1.5
NO_KNOWN_CAUSE = "Investigate — no known cause"


def anomaly_flag(is_anomalous: Column) -> Column:
    """Return ``ANOMALY`` where the condition is true, and ``NORMAL`` where it is false or null."""
    return when(is_anomalous, ANOMALY).otherwise(NORMAL)


def is_anomaly(flag: str = "anomaly_flag") -> Column:
    """Check whether the named flag column equals ``ANOMALY``."""
    return col(flag) == ANOMALY


def zscore_flag(z_score: Column, threshold: float = Z_THRESHOLD) -> Column:
    """Flag an unrounded z-score whose absolute value is strictly above the threshold."""
    return anomaly_flag(F.abs(z_score) > threshold)


def anomaly_direction(growth: Column) -> Column:
    """Return ``SPIKE`` for positive growth, otherwise ``DIP``."""
    return when(growth > 0, "SPIKE").otherwise("DIP")


def growth_class(flag: Column, growth: Column) -> Column:
    """Return the legend category for a month's bar in the growth chart. Zero counts as growth."""
    return (
        when(flag == ANOMALY, "Anomaly month")
        .when(growth >= 0, "Normal growth")
        .otherwise("Normal dip")
    )


def signed_percent(number: Column) -> Column:
    """Format a number as a signed percentage, such as ``+7.40%`` or ``-0.31%``."""
    return when(
        number.isNotNull(), format_string("%+.2f%%", _normalize_negative_zero(number))
    )


def month_label(day: Column) -> Column:
    """Format a date as month and year, such as ``October 2024``."""
    return concat(month_name(day), lit(" "), year(day).cast("string"))


def point_label(day: Column, z_score: Column) -> Column:
    """Format the two-line chart annotation for a flagged point: ``Oct 2024`` above ``Z=1.3``."""
    formatted_z = regexp_replace(
        format_string("%.2f", _normalize_negative_zero(z_score)), r"0\z", ""
    )
    z_label = when(z_score.isNull(), "nan").otherwise(formatted_z)
    return format_string("%.3s %d\nZ=%s", month_name(day), year(day), z_label)


def table_slug(source_file: Column) -> Column:
    """Return the file name stem used when exporting the tables of a PDF report."""
    stem = replace(source_file, lit(".pdf"), lit(""))
    return lower(replace(stem, lit(" "), lit("_")))


def _normalize_negative_zero(number: Column) -> Column:
    """Convert -0.0 to 0.0 by adding zero, which leaves all other values unchanged."""
    return number.cast("double") + 0.0
