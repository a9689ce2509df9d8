"""Tests for column expressions."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, struct

from paytide.functions import file_names, fiscal, fraud, labels, numeric, parsing
from tests.support.builders import make_dataframe


@pytest.fixture
def apply(spark):
    """Return a helper that maps each input (a scalar or tuple of the given types) to a column function's result."""

    def evaluate(func, inputs, *dtypes):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = make_dataframe(
            spark, rows, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes))
        )
        results = df.select(func(*map(col, df.columns))).collect()
        return {value: result for value, (result,) in zip(inputs, results)}

    return evaluate


def test_parse_number_accepts_any_digit_grouping(apply):
    cases = {
        "19,78,353.23": 1978353.23,
        "₹ 1\xa0000\t": 1000.0,
        "1e3": 1000.0,
        "-.5": -0.5,
        "+7.": 7.0,
    }
    assert apply(parsing.parse_number, cases, "string") == cases


def test_parse_number_returns_null_for_invalid_input(apply):
    invalid = [
        None,
        "",
        "-",
        "(5)",
        "1d",
        "2f",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "1_000",
        "१२",
        "0x1p3",
        "1.2.3",
    ]
    assert set(apply(parsing.parse_number, invalid, "string").values()) == {None}


def test_parse_count_requires_integer_in_bigint_range(apply):
    cases = {
        414.0: 414,
        414.5: None,
        -3.0: -3,
        2.0**63: None,
        -(2.0**63): -(2**63),
        None: None,
    }
    assert apply(parsing.parse_count, cases, "double") == cases


def test_parse_month_requires_full_month_name_and_four_digit_year(apply):
    valid = {"March-2024": date(2024, 3, 1), "\xa0dECEMBER-1999\n": date(1999, 12, 1)}
    cases = valid | dict.fromkeys(
        [
            "Mar-2024",
            "March-24",
            "March 2024",
            "March-20245",
            "March-0000",
            "45352",
            "",
            None,
        ]
    )
    assert apply(parsing.parse_month, cases, "string") == cases


def test_parse_sheet_month_does_not_trim_whitespace(apply):
    invalid = ["August 2024 ", "August 2024\n", "August  2024", "Sheet1"]
    cases = {"august 2024": date(2024, 8, 1)} | dict.fromkeys(invalid)
    assert apply(parsing.parse_sheet_month, cases, "string") == cases


def test_truncate_to_month_parses_supported_date_formats(apply):
    february_dates = [
        "2024-02-29",
        "February 4, 2024",
        "FEB 04, 2024",
        "4 feb 2024",
        "\t29 February 2024\xa0",
    ]
    invalid = [
        "2023-02-29",
        "2024-2-4",
        "2024-13-01",
        "Febr 4, 2024",
        "0 May 2024",
        "x 4 May 2024",
        "3 hours ago",
    ]
    cases = dict.fromkeys(february_dates, date(2024, 2, 1)) | dict.fromkeys(
        [*invalid, "", None]
    )
    assert apply(parsing.truncate_to_month, cases, "string") == cases


def test_fiscal_year_starts_in_april(apply):
    def build_fiscal_struct(date_col):
        return struct(
            fiscal.fiscal_year_label(date_col),
            fiscal.fiscal_month(date_col),
            fiscal.fiscal_quarter(date_col),
        )

    cases = {
        date(2024, 3, 1): ("FY2023-24", 12, 4),
        date(2024, 4, 1): ("FY2024-25", 1, 1),
        date(1999, 7, 1): ("FY1999-00", 4, 2),
    }
    assert apply(build_fiscal_struct, cases, "date") == cases


def test_round_measure_and_round_binary_differ_on_ties(apply):
    ties = [2.675, 1.015, 0.125]
    assert list(apply(numeric.round_measure, ties, "double").values()) == [
        2.68,
        1.01,
        0.12,
    ]
    assert list(apply(numeric.round_binary, ties, "double").values()) == [
        2.67,
        1.01,
        0.12,
    ]


def test_round_binary_matches_python_round(apply):
    rng = Random(1)
    values = [
        (10 * rng.randrange(-(10**digits), 10**digits) + 5) / 1000
        for digits in range(19)
        for _ in range(300)
    ]
    values += [0.005, 1e300, 1.7e308, 5e-324]
    assert apply(numeric.round_binary, values, "double") == {
        value: round(value, 2) for value in values
    }


def test_exact_percent_change_matches_rational_arithmetic(apply):
    def reference_percent_change(current, previous):
        change = Fraction(current - previous) / Fraction(previous) * 10_000
        return (-1 if change < 0 else 1) * int(abs(change) + Fraction(1, 2)) / 100

    rng = Random(2)
    bases = [
        Decimal(200) * 10**digits * sign for digits in range(14) for sign in (1, -1)
    ]
    pairs = [
        (
            base * (2 * rng.randrange(-99_999, 99_999) + 1) / 20_000
            + Decimal(offset) / 100,
            base,
        )
        for base in bases
        for offset in (-1, 0, 1) * 5
    ]
    cases = {pair: reference_percent_change(*pair) for pair in pairs} | dict.fromkeys(
        [(1, 0), (10**15, 0), (None, 1), (1, None)]
    )
    assert (
        apply(numeric.exact_percent_change, cases, "decimal(22,2)", "decimal(22,2)")
        == cases
    )


def test_tag_fraud_type_applies_rules_in_priority_order(apply):
    cases = {
        "Online fraud via fake QR and PHISHING": "phishing",
        "Number portability is coming": "sim_swap",
        "SIM-swap and sim\xa0swap": "not_fraud",
        None: "not_fraud",
    }
    assert apply(fraud.tag_fraud_type, cases, "string") == cases


def test_signed_percent_always_includes_sign(apply):
    cases = {
        7.4: "+7.40%",
        -0.31: "-0.31%",
        -0.0: "+0.00%",
        12345678.9: "+12345678.90%",
        None: None,
    }
    assert apply(labels.signed_percent, cases, "double") == cases


def test_point_label_uses_minimal_decimal_places(apply):
    formatted = {
        -1.25: "-1.25",
        1.3: "1.3",
        2.0: "2.0",
        10.0: "10.0",
        -0.0: "0.0",
        None: "nan",
    }
    cases = {
        (date(2024, 10, 1), z_score): f"Oct 2024\nZ={text}"
        for z_score, text in formatted.items()
    }
    assert apply(labels.point_label, cases, "date", "double") == cases


def test_zero_growth_is_labelled_dip_in_reports_and_growth_in_charts(apply):
    assert apply(labels.anomaly_direction, [0.0, 0.01], "double") == {
        0.0: "DIP",
        0.01: "SPIKE",
    }
    cases = {
        ("NORMAL", 0.0): "Normal growth",
        ("NORMAL", -0.01): "Normal dip",
        ("ANOMALY", 1.0): "Anomaly month",
    }
    assert apply(labels.growth_class, cases, "string", "double") == cases


def test_pattern_rank_matches_basename_case_sensitively(apply):
    cases = {
        "a/PSI.XLSX": 1,
        "PSI 1.xlsx": 2,
        "PAYMENTSYSTEM_1.xlsx": 4,
        "PSI/a.xlsx": None,
        "psi.xlsx": None,
    }
    assert (
        apply(
            lambda path: file_names.pattern_rank(path, file_names.SYSTEMS),
            cases,
            "string",
        )
        == cases
    )
