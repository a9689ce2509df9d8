"""Not-null, length, precision, unique and foreign key constraints, validated in Spark instead of a database.

As in SQL, nulls violate only not-null constraints.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    inline_outer,
    isnotnull,
    isnull,
    length,
    lit,
    nanvl,
    struct,
)
from pyspark.sql.types import DataType, DecimalType, IntegerType, StructType

from paytide.functions.choices import any_of, first_match


@dataclass(frozen=True)
class RowRule:
    """A row-level constraint. ``broken`` is true for rows that violate it."""

    name: str
    broken: Column


@dataclass(frozen=True)
class Unique:
    """A unique constraint. Each duplicate of a non-null key, excluding the first occurrence, is a violation."""

    name: str
    columns: Sequence[str]


@dataclass(frozen=True)
class References:
    """A foreign key constraint. Values must exist in the same-named column of a dimension table.

    The keys are broadcast because dimensions are small: one row per calendar month or tracked system.
    """

    name: str
    column: str
    dimension: DataFrame


Rule = RowRule | Unique | References


def not_null(name: str, *columns: str) -> RowRule:
    """Build a rule that requires all ``columns`` to be non-null."""
    return RowRule(name, any_of(isnull(column) for column in columns))


def max_length(name: str, column: str, max_chars: int) -> RowRule:
    """Build a rule that limits ``column`` to ``max_chars`` characters."""
    return RowRule(name, length(column) > max_chars)


def fits_declared_types(name: str, schema: str, *columns: str) -> RowRule:
    """Build a rule that requires ``columns`` to fit the int or decimal types declared in ``schema``."""
    parsed_schema = StructType.fromDDL(schema)
    return RowRule(
        name,
        any_of(
            _overflows(col(column), parsed_schema[column].dataType)
            for column in columns
        ),
    )


def reject_reason(rules: Sequence[RowRule]) -> Column:
    """Return the name of the first rule that a row violates, or null if it passes them all."""
    return first_match((rule.broken, rule.name) for rule in rules)


def count_violations(
    table_name: str, df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return ``checked_rows`` and ``violations`` for each rule, computed in a single scan of ``df``."""
    rule_counts = []
    for index, rule in enumerate(rules):
        match rule:
            case RowRule():
                violations = count_if(rule.broken)
            case Unique():
                has_no_nulls = ~any_of(isnull(column) for column in rule.columns)
                violations = count_if(has_no_nulls) - count_distinct(*rule.columns)
            case References():
                parent_col = f"_parent_{index}"
                parent_keys = rule.dimension.select(col(rule.column).alias(parent_col))
                df = df.join(
                    broadcast(parent_keys), col(rule.column) == col(parent_col), "left"
                )
                violations = count_if(isnotnull(rule.column) & isnull(parent_col))
        rule_counts.append(
            struct(
                lit(rule.name).alias("rule"),
                count("*").alias("checked_rows"),
                violations.alias("violations"),
            )
        )
    totals = df.agg(array(*rule_counts).alias("counts"))
    return totals.select(lit(table_name).alias("table_name"), inline_outer("counts"))


def _overflows(value: Column, data_type: DataType) -> Column:
    value = nanvl(value.cast("double"), lit(None))
    if isinstance(data_type, IntegerType):
        return ~value.between(-(2**31), 2**31 - 1)
    if isinstance(data_type, DecimalType):
        overflow_threshold = (10**data_type.precision - 0.5) / 10**data_type.scale
        return F.abs(value) >= overflow_threshold
    raise TypeError(f"No precision rule for {data_type.simpleString()}.")
