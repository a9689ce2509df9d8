"""Calendar and financial-year date attributes. The financial year runs from April to March."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat,
    element_at,
    lit,
    lpad,
    month,
    pmod,
    trunc,
    year,
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
APRIL = 4


def truncate_to_month(date_col: Column) -> Column:
    """Truncate a date or timezone-naive timestamp to the first day of its month."""
    return trunc(date_col.cast("date"), "month")


def month_index(date_col: Column) -> Column:
    """Return a sequential month number, so that adjacent calendar months differ by one."""
    return year(date_col) * 12 + month(date_col)


def month_name(date_col: Column) -> Column:
    """Return the full English name of the month."""
    return element_at(lit(list(MONTH_NAMES)), month(date_col))


def fiscal_start_year(date_col: Column, start_month: int = APRIL) -> Column:
    """Return the calendar year in which the date's financial year starts."""
    return year(date_col) - (month(date_col) < start_month).cast("int")


def fiscal_year_label(date_col: Column, start_month: int = APRIL) -> Column:
    """Format the financial year as a label such as ``FY2024-25``."""
    start_year = fiscal_start_year(date_col, start_month)
    end_year_suffix = lpad(((start_year + 1) % 100).cast("string"), 2, "0")
    return concat(lit("FY"), start_year.cast("string"), lit("-"), end_year_suffix)


def fiscal_month(date_col: Column, start_month: int = APRIL) -> Column:
    """Return the month of the financial year: 1 for April, 12 for March."""
    return pmod(month(date_col) - start_month, lit(12)) + 1


def fiscal_quarter(date_col: Column, start_month: int = APRIL) -> Column:
    """Return the quarter of the financial year: 1 for April to June, 4 for January to March."""
    return ceil(fiscal_month(date_col, start_month) / 3).cast("int")


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return expressions for all calendar attributes of a month, keyed by column name."""
    return {
        "month_num": month(date_col),
        "month_name": month_name(date_col),
        "quarter": fiscal_quarter(date_col),
        "calendar_year": year(date_col),
        "financial_year": fiscal_year_label(date_col),
        "fy_month_num": fiscal_month(date_col),
    }
