"""Classify report files by file name."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import substring_index

from paytide.functions.choices import first_match

MONTHLY = "monthly"
SYSTEMS = "systems"

# Case-sensitive glob patterns for each report type, in order of precedence.
REPORT_PATTERNS = {
    MONTHLY: ("*upi*Monthly*.xlsx",),
    SYSTEMS: ("PSI*.XLSX", "PSI*.xlsx", "PAYMENTSYSTEM*.XLSX", "PAYMENTSYSTEM*.xlsx"),
}


def file_name(file_path: Column) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(file_path, "/", -1)


def pattern_rank(file_path: Column, report_type: str) -> Column:
    """Return the 1-based rank of the report type's first pattern that matches the file name, or null."""
    ranked_patterns = enumerate(REPORT_PATTERNS[report_type], start=1)
    return first_match(
        (_matches_file_patterns(file_path, pattern), rank)
        for rank, pattern in ranked_patterns
    )


def is_report_file(file_path: Column, *kinds: str) -> Column:
    """Check whether the file name matches a pattern for any of the given report types."""
    return _matches_file_patterns(
        file_path, *(pattern for kind in kinds for pattern in REPORT_PATTERNS[kind])
    )


def _matches_file_patterns(file_path: Column, *patterns: str) -> Column:
    alternation = "|".join(
        ".*?".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    )
    return file_name(file_path).rlike(rf"(?s)\A(?:{alternation})\z")
