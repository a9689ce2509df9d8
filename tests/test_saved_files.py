"""Tests for loading the warehouse from CSV files and delivering outputs to fixed paths."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from paytide.jobs import delivery, imports, refresh, warehouse
from paytide.jobs.cleaning import MONTHLY_MASTER
from paytide.jobs.news import ARTICLES
from paytide.plans.catalog import sql_definitions
from paytide.plans.warehouse import queries
from paytide.sources.store import Store, publish
from tests.support.builders import (
    MONTHLY_HEADER,
    month,
    workbook,
    write_feed,
    write_files,
)
from tests.support.compare import assert_same_rows


def test_csv_load_rejects_only_invalid_records(spark, tmp_path):
    files = {
        "monthly.csv": "\ufeffvolume_mn,market_id,report_month\n"
        "1.005,1,2024-05-01\nn/a,1,2024-04-01\n1.0E7,2,2024-05-01\n"
        '1e10,3,2024-05-01\n1,,2024-05-01\n1,4,May\n1,5,2024-05-01,9\n"1,6,2024-05-01\nNaN,7,2024-05-01',
        "systems.csv": "market_id,report_month,payment_system,share_of_value_pct\n"
        "1,2024-05-01,NEFT,7.5\n1,2024-05-01,upi,1",
        "news/a.csv": "headline,date,fraud_type\nphishing,4 May 2024,own\nphishing,4 May 2024,own\n,,x",
    }
    root = write_files(tmp_path, {name: text.encode() for name, text in files.items()})
    store = imports.load_csv_masters(
        spark,
        f"{root}/monthly.csv",
        f"{root}/systems.csv",
        f"{root}/news",
        f"{root}/out",
    )

    facts_df = warehouse.read_unioned_facts(store)
    assert_same_rows(
        facts_df.select("date_id", "report_month").distinct(), [(2, date(2024, 5, 1))]
    )
    assert_same_rows(
        facts_df.select(
            "market_id", "system_id", "volume_mn", "share_of_value_pct", "fraud_type"
        ),
        [
            (1, None, Decimal("1.01"), None, None),
            (2, None, Decimal("10000000.00"), None, None),
            (7, None, None, None, None),
            (1, 3, None, Decimal("7.50"), None),
            *[(None, None, None, None, "own")] * 2,
        ],
    )
    rejected_rows = [
        row for fact in warehouse.FACTS for row in store.read_rejected(fact).collect()
    ]
    assert_same_rows(
        [
            (Path(row.file_path).name, row.record, row.reject_reason)
            for row in rejected_rows
        ],
        [
            ("monthly.csv", "n/a,1,2024-04-01", "bad_volume_mn"),
            ("monthly.csv", "1e10,3,2024-05-01", "figure_too_large"),
            ("monthly.csv", "1,,2024-05-01", "no_market"),
            ("monthly.csv", "1,4,May", "bad_report_month"),
            ("monthly.csv", "1,5,2024-05-01,9", "field_count"),
            ("monthly.csv", '"1,6,2024-05-01', "field_count"),
            ("systems.csv", "1,2024-05-01,upi,1", "no_system_key"),
            ("a.csv", ",,x", "missing_headline"),
        ],
    )


def test_external_reader_sees_only_latest_delivery(spark, tmp_path):
    monthly_rows = [[f"{month(i):%B-%Y}", 1, 10 + i, 100] for i in range(6)]
    landing_dir = write_files(
        tmp_path / "landing",
        {"upi_Monthly.xlsx": workbook({"Data": [MONTHLY_HEADER, *monthly_rows]})},
    )
    page = (
        1,
        1,
        1,
        "daily",
        "/",
        200,
        datetime(2025, 1, 1),
        '<article><h2>"a",\n🙂</h2></article>',
    )
    root = str(tmp_path / "out")
    delivery_dir = str(tmp_path / "delivered")
    refresh.full_refresh(
        spark,
        landing_dir,
        write_feed(tmp_path / "pages.parquet", "news_pages", [page]),
        root,
    )
    master_df = Store(spark, f"{root}/{refresh.CLEAN}").read(MONTHLY_MASTER)
    publish(f"{root}/{refresh.CLEAN}", {MONTHLY_MASTER: master_df.repartition(3)})
    delivery.deliver_outputs(spark, root, delivery_dir)

    publish(
        f"{root}/{refresh.CLEAN}",
        {MONTHLY_MASTER: master_df.filter("volume_mn = 12").coalesce(1)},
    )
    publish(
        f"{root}/{refresh.NEWS}",
        {ARTICLES: Store(spark, f"{root}/{refresh.NEWS}").read(ARTICLES).limit(0)},
    )
    delivery.deliver_outputs(spark, root, delivery_dir)

    part_files = Path(delivery_dir, "csv", "clean_upi_monthly").rglob("*.csv")
    assert [
        row["volume_mn"]
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ] == ["12.0"]
    assert_same_rows(
        delivery.delivery_summary(spark, delivery_dir),
        [
            ("clean_upi_monthly", "csv", 1, 1, Decimal("12.00"), None),
            ("clean_payment_systems", "csv", 0, 0, Decimal("0.00"), None),
            ("anomaly_results", "csv", 4, 1, Decimal("54.00"), None),
            ("news_raw", "csv", 1, None, None, 6),
            ("news_raw", "json", 1, None, None, 6),
        ],
    )
