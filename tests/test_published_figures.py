"""Regression tests against the published UPI statistics for April 2023 to March 2025."""

from decimal import Decimal

import pytest

from paytide.plans.catalog import named_queries
from tests.support.builders import month, write_data_folder
from tests.support.compare import column

# One row per month: (live banks, volume in millions, value in crores).
MONTHS = [
    (414, 8863.26, 1415504.71),
    (445, 9415.19, 1489145.44),
    (458, 9335.06, 1475464.26),
    (473, 9964.61, 1533536.44),
    (484, 10586.02, 1576536.56),
    (492, 10555.69, 1579133.18),
    (505, 11408.79, 1715768.34),
    (516, 11235.29, 1739740.61),
    (522, 12020.23, 1822949.42),
    (550, 12203.02, 1841083.97),
    (560, 12102.67, 1827869.35),
    (572, 13440.0, 1978353.23),
    (583, 13303.99, 1964464.52),
    (598, 14035.84, 2044937.05),
    (602, 13885.14, 2007081.2),
    (605, 14435.55, 2064292.41),
    (608, 14963.05, 2060735.57),
    (622, 15041.75, 2063994.71),
    (632, 16584.97, 2349821.46),
    (637, 15482.02, 2155187.4),
    (641, 16730.01, 2324699.91),
    (647, 16996.0, 2348037.12),
    (653, 16106.19, 2196481.69),
    (661, 18301.51, 2477221.61),
]
# Volume and value per payment system in April 2024.
SYSTEMS = [
    ("Credit_Card", 184.34, 61982.01),
    ("Debit_Card", 112.63, 30022.42),
    ("IMPS", 550.37, 592278.85),
    ("NEFT", 704.0, 3130549.49),
    ("RTGS", 23.45, 12800746.32),
    ("UPI", 13303.99, 1964464.52),
]


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    feeds = {
        "monthly_figures": [
            (0, month(i), *figures) for i, figures in enumerate(MONTHS)
        ],
        "system_figures": [(0, month(12), *figures) for figures in SYSTEMS],
    }
    data_dir = write_data_folder(tmp_path_factory.mktemp("published"), feeds)
    return lambda name: named_queries()[name](spark, data_dir)


def test_growth_timeline_and_ticket_size_trend(query):
    timeline = query("growth_timeline").collect()
    assert (timeline[0].avg_txn_value_rs, timeline[0].volume_mom_pct) == (1597.05, None)
    assert (
        timeline[1].volume_mom_pct,
        timeline[1].value_mom_pct,
        timeline[12].volume_yoy_pct,
    ) == (6.23, 5.2, 50.1)
    assert [row.volume_rank_in_fy for row in timeline[:12]] == [
        12,
        10,
        11,
        9,
        7,
        8,
        5,
        6,
        4,
        2,
        3,
        1,
    ]
    assert [row.volume_rank_in_fy for row in timeline[12:]] == [
        12,
        10,
        11,
        9,
        8,
        7,
        4,
        6,
        3,
        2,
        5,
        1,
    ]

    trend = query("ticket_size_trend").collect()
    assert [trend[i].rolling_3m_avg_txn_value for i in (0, 1, 2, -1)] == [
        1597.05,
        1589.35,
        1586.42,
        1366.28,
    ]
    assert trend[-1].pct_change_from_start == -15.25


def test_fiscal_year_summary(query):
    summary_df = query("fiscal_year_summary")
    assert summary_df.select(
        "total_volume_mn", "total_value_cr", "volume_range_mn", "max_banks_live"
    ).collect() == [
        (Decimal("131129.83"), Decimal("19995085.51"), Decimal("4576.74"), 572),
        (Decimal("185866.02"), Decimal("26056954.65"), Decimal("4997.52"), 661),
    ]
    assert column(summary_df, "avg_txn_value_rs", "financial_year") == pytest.approx(
        [1528.618333, 1404.6425]
    )
    assert column(summary_df, "fyoy_volume_growth_pct", "financial_year") == [
        None,
        41.74,
    ]


def test_market_shares_and_total_retail_volume(query):
    ranking = query("market_share_ranking").collect()
    assert [row.system_name for row in ranking] == [
        "UPI",
        "NEFT",
        "IMPS",
        "Credit_Card",
        "Debit_Card",
        "RTGS",
    ]
    assert [
        (row.share_of_volume_pct, row.share_of_value_pct) for row in ranking[::5]
    ] == [(89.42, 10.57), (0.16, 68.9)]
    assert query("dominance_trend").first().total_retail_volume_mn == Decimal(
        "14558.36"
    )


def test_flags_anomalous_months(query):
    flagged_df = (
        query("zscore_anomalies")
        .filter("anomaly_flag = 'ANOMALY'")
        .select("report_month", "z_score")
    )
    assert flagged_df.collect() == [
        (month(19), -1.91),
        (month(22), -1.64),
        (month(23), 1.97),
    ]

    by_month = {row.report_month: row for row in query("detect_anomalies").collect()}
    assert (
        by_month[min(by_month)].avg_txn_delta
        == by_month[month(2)].avg_txn_delta
        == -0.06828355377963558
    )
    assert [by_month[month(i)].z_score for i in (18, 19, 23)] == [1.33, -1.85, 1.96]
    assert [row.anomaly_flag for row in by_month.values()].count("ANOMALY") == 4
    assert by_month[month(18)].anomaly_flag == "ANOMALY"
