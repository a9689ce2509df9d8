"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from paytide.operators.quality import unit_slip_suspects
from paytide.plans.catalog import named_queries
from tests.support.background import started_ahead
from tests.support.builders import (
    feed,
    make_figure_rows,
    make_indicator_row,
    month,
    write_data_folder,
)
from tests.support.compare import assert_same_rows

JAN, FEB, MAR, APR, MAY, JUN, JUL = (
    date(2024, month_number, 1) for month_number in range(1, 8)
)


def make_payment(
    payment_id: int,
    paid_on: str | None,
    received_on: str,
    system: str,
    bank: str,
    amount: int,
) -> tuple:
    timestamps = (
        month_day and datetime.fromisoformat(f"2024-{month_day}")
        for month_day in (paid_on, received_on)
    )
    return payment_id, 1, *timestamps, system, bank, payment_id, amount


FEEDS = {
    # Market 1 grows by 10, 20 and -50 percent and has no row for May. Market 2 is flat until it doubles in June.
    "monthly_figures": [
        (1, FEB, 10, 100, 1000),
        (1, MAR, 11, 110, 990),
        (1, APR, 12, 132, 891),
        (1, JUN, 12, 66, 1782),
        *((2, report_month, 5, 10, 100) for report_month in (JAN, FEB, MAR, APR, MAY)),
        (2, JUN, 5, 20, 200),
    ],
    "system_figures": [
        (1, APR, "UPI", 60, 100),
        (1, APR, "NEFT", 20, 100),
        (1, APR, "RTGS", 20, 800),
        (1, APR, "Credit_Card", None, None),
        (1, APR, "Wallet", 5, 5),
        (1, JUN, "UPI", 66, 1782),
        (1, JUN, "NEFT", 22, 218),
        (2, APR, "UPI", 10, None),
        (3, JUL, "UPI", 1, 1),
    ],
    "known_events": [(MAR, "Year end")],
    "payments": [
        *[make_payment(1, "04-01", "04-01", "UPI", "A", 100)] * 2,
        make_payment(2, "04-01", "05-02", "UPI", "A", 50),
        make_payment(3, "04-29", "04-29", "UPI", "B", 30),
        make_payment(4, "04-29", "04-28", "RTGS", "B", 820),
        make_payment(5, "05-01", "05-01", "UPI", "B", 90),
        make_payment(6, None, "05-01", "UPI", "A", 7),
    ],
    "sheet_rows": [
        ("a_upi_Monthly.xlsx", 1, 0, "Data", True, 2, ["May-2024", "1", "1,000", "5"]),
        ("b_upi_Monthly.xlsx", 1, 0, "Data", True, 2, ["May-2024", "1", "1000", "5"]),
        ("b_upi_Monthly.xlsx", 1, 0, "Data", True, 3, ["May-2024", "1", "900", "5"]),
        ("b_upi_Monthly.xlsx", 1, 0, "Data", True, 4, ["June-2024", "1", "900", "5"]),
        (
            "PSI1.xlsx",
            1,
            0,
            "May 2024",
            True,
            10,
            make_indicator_row("2.6 UPI @", "1", "1"),
        ),
        (
            "PSI1.xlsx",
            1,
            0,
            "May 2024",
            True,
            11,
            make_indicator_row("2.3 IMPS", "1", "1"),
        ),
        (
            "PSI2.xlsx",
            2,
            0,
            "May 2024",
            True,
            61,
            make_indicator_row("2.6 UPI @", "1", "1"),
        ),
    ],
    "report_tables": [
        (
            "R.pdf",
            "primary",
            1,
            0,
            [
                ["Value (Cr)", " MONTH", "Volume"],
                ["1,00,000", "May-2024", "x"],
                ["9", "Total"],
            ],
        )
    ],
    "news_articles": [
        (1, "Phishing wave", "4 June 2024", "/a", "daily", None, None),
        (2, "phishing wave", "2024-06-05", "/a", "daily", None, None),
        (3, "Rates rise", "June 6, 2024", "", "daily", None, None),
        (4, "Vishing", "unknown", "/b", "daily", None, None),
    ],
}

# Query name -> (filter predicate, *expected rows). Dates are MM-DD in 2024, and "-" represents null.
WORKED_EXAMPLES = {
    "fiscal_year_summary": (
        "true",
        "1 FY2023-24 2 210 1990 105 110 100 10 95 11 -",
        "1 FY2024-25 2 198 2673 99 132 66 66 168.75 12 -5.71",
        "2 FY2023-24 3 30 300 10 10 10 0 100 5 -",
        "2 FY2024-25 3 40 400 13.3333 20 10 10 100 5 33.33",
    ),
    "zscore_timeline": (
        "market_id = 1",
        "1 02-01 100 - -",
        "1 03-01 110 10 0.44",
        "1 04-01 132 20 0.7",
        "1 06-01 66 -50 -1.14",
    ),
    "dominance_trend": (
        "market_id < 3",
        "1 04-01 April 2024 60 60 10 20 - 800 80",
        "1 06-01 June 2024 66 75 89.1 22 - - 88",
        "2 04-01 April 2024 10 100 - - - - 10",
    ),
    "market_share_ranking": (
        "market_id = 1 AND month_name = 'April'",
        "1 04-01 April 2024 Credit_Card Card - - - - 1",
        "1 04-01 April 2024 UPI Retail 60 100 60 10 2",
        "1 04-01 April 2024 NEFT Retail 20 100 20 10 3",
        "1 04-01 April 2024 RTGS Large Value 20 800 20 80 3",
    ),
    "headline_kpis": (
        "true",
        "1 4 02-01 06-01 100 270 0 67.5 49.55 20 80",
        "2 6 01-01 06-01 100 100 1 100 - - -",
        "3 0 - - - - 0 100 100 - -",
    ),
    "national_growth_timeline": (
        "true",
        "01-01 FY2023-24 1 10 100 - - 100 - 10 3",
        "02-01 FY2023-24 2 110 1100 1000 1000 100 - 120 2",
        "03-01 FY2023-24 2 120 1090 9.09 -0.91 90.83 - 240 1",
        "04-01 FY2024-25 2 142 991 18.33 -9.08 69.79 - 142 1",
        "05-01 FY2024-25 1 10 100 -92.96 -89.91 100 - 152 3",
        "06-01 FY2024-25 2 86 1982 760 1882 230.47 - 238 2",
    ),
    "calendar_growth": (
        "market_id = 1 AND month(report_month) > 3",
        "1 04-01 False 132 20 - 20 -",
        "1 05-01 True - - - - -",
        "1 06-01 False 66 - - -50 -",
    ),
    "divergence_streaks": (
        "true",
        "1 03-01 04-01 volume_up_value_down 2 30",
        "1 06-01 06-01 volume_down_value_up 1 150",
    ),
    "share_shift": (
        "market_id = 1",
        "1 UPI 2 04-01 06-01 60 75 7.5",
        "1 NEFT 2 04-01 06-01 20 25 2.5",
        "1 RTGS 1 04-01 04-01 20 20 -",
    ),
    "fiscal_subtotals": (
        "system_name IS NULL AND (quarter IS NULL OR system_category IS NULL)",
        "FY2024-25 - - - 199 3001 3",
        "FY2024-25 1 - - 198 3000 2",
        "FY2024-25 2 - - 1 1 1",
        "FY2024-25 - Retail - 179 2201 3",
        "FY2024-25 - Large Value - 20 800 1",
        "FY2024-25 - Card - 0 0 1",
    ),
    # Market 2 has a volume but a null value, so the average ticket size uses only 127 of the 137 million payments.
    "count_value_contrast": (
        "payment_system = 'UPI'",
        "FY2024-25 UPI 137 1883 68.8442 62.7458 148.268",
    ),
    "seasonal_profile": (
        "true",
        "11 False 1 0 0 0 0 0",
        "12 True 2 2.5 5 7.5 0 0",
        "1 False 2 5 10 15 0 0",
        "2 False 1 0 0 0 0 0",
        "3 False 2 -12.5 25 62.5 1 0",
    ),
    "unexplained_anomaly_queue": ("true", "06-01 2 1 100 1.79 SPIKE 1"),
    "transaction_growth_timeline": (
        "true",
        "1 04-01 FY2024-25 3 180 2 - - 60 - 3 1",
        "1 05-01 FY2024-25 1 90 1 -66.67 -50 90 - 4 2",
    ),
    "transaction_market_share": (
        "month(report_month) = 4 AND payment_system IN ('UPI', 'RTGS', 'NEFT')",
        "04-01 UPI 3 180 75 18 1 2",
        "04-01 RTGS 1 820 25 82 2 1",
        "04-01 NEFT 0 0 0 0 3 3",
    ),
    "bank_league_table": (
        "true",
        "04-01 A 2 150 66.6667 1 -",
        "04-01 B 1 30 33.3333 2 -",
        "05-01 B 1 90 100 1 2",
    ),
    "daily_volume_anomalies": (
        "day(paid_on) > 27",
        "1 04-28 0 - - - NORMAL",
        "1 04-29 2 0.0714286 0.377964 5.10252 ANOMALY",
        "1 04-30 0 0.0714286 0.377964 -0.188982 NORMAL",
    ),
    "late_payment_impact": (
        "true",
        "1 04-01 3 1 50 33.3333 05-02",
        "1 05-01 1 0 0 0 05-01",
    ),
    "coverage_profile": (
        "market_id = 1",
        "monthly_figures 1 4 02-01 06-01 4 1 []",
        "system_figures 1 7 04-01 06-01 2 1 ['Credit_Card', 'NEFT', 'RTGS', 'UPI', 'Wallet']",
    ),
    "reconcile_sources": (
        "month(report_month) IN (4, 6, 7)",
        "1 04-01 132 60 -72 -791 differs",
        "1 06-01 66 66 0 0 match",
        "2 04-01 10 10 0 - incomplete",
        "2 06-01 20 - - - only_monthly",
        "3 07-01 - 1 - - only_systems",
    ),
    "report_overlap_conflicts": (
        "true",
        "1 05-01 3 2 2 a_upi_Monthly.xlsx 2 1000 900 1000",
    ),
    "report_layout_drift": (
        "label LIKE '2.%'",
        "05-01 2.6 UPI @ 2 1 1 0 10 61",
        "05-01 2.3 IMPS 2 1 0 1 11 11",
        "05-01 2.5 NEFT 2 0 0 2 - -",
    ),
    "report_tables_to_series": ("true", "R.pdf r_table_0 1 05-01 - 100000"),
    "fraud_news_monthly": (
        "true",
        "06-01 phishing 2 1 66.6667",
        "06-01 not_fraud 1 0 33.3333",
        "- vishing 1 1 100",
    ),
    "news_anomaly_correlation": (
        "fraud_type = 'phishing'",
        "phishing -1 5 0 -",
        "phishing 0 5 2 1",
        "phishing 1 5 2 -0.25",
    ),
}


def written(value: object) -> str:
    if isinstance(value, float | Decimal):
        return f"{float(value):.6g}"
    return (
        f"{value:%m-%d}"
        if isinstance(value, date)
        else "-" if value is None else str(value)
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_data_folder(tmp_path_factory.mktemp("worked"), FEEDS)
    queries = named_queries()

    def run_query(name: str) -> list:
        return queries[name](spark, data_dir).filter(WORKED_EXAMPLES[name][0]).collect()

    with started_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_returns_expected_rows(request, results, name):
    rows = results[request.node.name].result()
    assert sorted(" ".join(map(written, row)) for row in rows) == sorted(
        WORKED_EXAMPLES[name][1:]
    )


def test_flags_unit_errors_that_differ_from_local_baseline_by_power_of_ten(spark):
    volumes_by_market = {
        1: [100, 320, 100],
        2: [100, 100_000, 100, 100_000, 100],
        3: [100, 104, 98, 11],
        4: [100, 100, 1000, 1200, 100],
        5: [100] * 6 + [1000] * 6,
        6: [100, 1000],
        7: [100, None, 0, 100, 1800],
    }
    figures_df = feed(
        spark,
        "monthly_figures",
        [
            row
            for market_id, volumes in volumes_by_market.items()
            for row in make_figure_rows(volumes, market=market_id)
        ],
    )

    def find_volume_suspects(**options):
        suspects_df = unit_slip_suspects(figures_df, **options).filter(
            "figure = 'volume_mn'"
        )
        return suspects_df.select(
            "market_id", "report_month", "power_of_ten", "suggested"
        )

    expected = [
        (2, month(1), 3, 100.0),
        (2, month(3), 3, 100.0),
        (3, month(3), -1, 110.0),
        (4, month(2), 1, 100.0),
        (4, month(3), 1, 120.0),
    ]
    assert_same_rows(find_volume_suspects(), expected)
    assert_same_rows(
        find_volume_suspects(tolerance=2), [*expected, (7, month(4), 1, 180.0)]
    )
