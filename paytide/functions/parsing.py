"""Parse text into numbers, months and timestamps. Invalid input returns null and never raises an error."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    expr,
    last_day,
    least,
    lit,
    make_date,
    regexp_replace,
    replace,
    rint,
    split,
    substring_index,
    translate,
    try_element_at,
    when,
)

from paytide.functions.fiscal import MONTH_NAMES

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Validate the format before casting: Spark's casts also accept text such as "1d" or "2025-3", and
# each failed cast incurs the overhead of an exception.
INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,3})?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"

# Matches "2025-03-04", "March 4, 2025" or "4 March 2025"; the last alternative is a catch-all.
_REPORT_DATE_PATTERN = (
    r"(?s)\A\p{IsWhite_Space}*+(?:([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"|([A-Za-z]{3,9}) ([0-9]{1,2}), ([0-9]{4})"
    r"|([0-9]{1,2}) ([A-Za-z]{3,9}) ([0-9]{4}))\p{IsWhite_Space}*+\z|\A.*"
)
_YEAR_MONTH_DAY_REPLACEMENT = "0$1$6$9 $2$4$8 0$3$5$7"

_MONTH_NUMBER_BY_NAME = {
    name.lower(): number for number, name in enumerate(MONTH_NAMES, start=1)
}
_MONTH_NUMBER_BY_ALIAS = {
    alias: number
    for name, number in _MONTH_NUMBER_BY_NAME.items()
    for alias in (name, name[:3], f"{number:02}")
}


def strip_whitespace(text: Column) -> Column:
    """Trim Unicode whitespace, including tabs and non-breaking spaces, from both ends."""
    return btrim(text, lit(WHITE_SPACE))


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches the regex ``pattern`` and fits ``data_type``; otherwise return null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """A finite double from text such as ``₹19,78,353.23``, however its digits are grouped.

    Most cells hold only digits, commas and a point, and take a path that is twice as fast.
    """
    no_commas = replace(text, lit(","))
    is_plain_number = no_commas.rlike(r"\A[0-9]{1,18}+(?:\.[0-9]++)?+\z")
    number = cast_if_matches(
        regexp_replace(no_commas, r"[₹\p{IsWhite_Space}]", ""), NUMBER_PATTERN, "double"
    )
    return when(is_plain_number, no_commas.try_cast("double")).when(
        F.abs(number) < float("inf"), number
    )


def parse_count(number: Column) -> Column:
    """Cast a double to bigint if it is an integer within range; otherwise return null."""
    in_range = (number >= -float(2**63)) & (number < float(2**63))
    return when(in_range & (number == rint(number)), number.try_cast("bigint"))


def parse_month(text: Column) -> Column:
    """Parse text like ``March-2024`` to the first day of the month, ignoring case and surrounding whitespace."""
    return _parse_month_name_and_year(strip_whitespace(text), "-")


def parse_sheet_month(sheet_name: Column) -> Column:
    """Parse a sheet name formatted exactly like ``August 2024`` to the first day of the month, ignoring case."""
    return _parse_month_name_and_year(sheet_name, " ")


def truncate_to_month(date_text: Column) -> Column:
    """Parse a date string and return the first day of its month, or null if the date is invalid."""
    parts = split(
        regexp_replace(date_text, _REPORT_DATE_PATTERN, _YEAR_MONTH_DAY_REPLACEMENT),
        " ",
    )
    year = parts[0].cast("int")
    day = parts[2].cast("int")
    month_start = _make_month_start(year, parts[1], _MONTH_NUMBER_BY_ALIAS)
    return when(
        (least(year, day) > 0) & (day <= F.day(last_day(month_start))), month_start
    )


def _parse_month_name_and_year(text: Column, separator: str) -> Column:
    matches_format = text.rlike(rf"\A[A-Za-z]{{3,9}}{separator}(?!0000)[0-9]{{4}}\z")
    month_name = substring_index(text, separator, 1)
    year = substring_index(text, separator, -1)
    return when(
        matches_format,
        _make_month_start(year.try_cast("int"), month_name, _MONTH_NUMBER_BY_NAME),
    )


def _make_month_start(
    year: Column, month: Column, month_numbers: dict[str, int]
) -> Column:
    month_map = expr(
        "map({})".format(
            ", ".join(f"'{alias}', {number}" for alias, number in month_numbers.items())
        )
    )
    # Avoid ``lower``: its first call in a JVM spends seconds loading Unicode tables that month names do not need.
    month_lower = translate(month, string.ascii_uppercase, string.ascii_lowercase)
    return make_date(year, try_element_at(month_map, month_lower), lit(1))
