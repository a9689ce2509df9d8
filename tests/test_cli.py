"""End-to-end CLI tests, from master CSV files to reports."""

import json

import pytest

from paytide.cli import main
from paytide.sources.store import Store
from tests.support.builders import month, write_feed, write_files
from tests.support.compare import assert_same_rows


def test_single_market_csv_to_report_end_to_end(spark, tmp_path, capsys):
    # Synthetic master files with no market column; October 2023 is the outlier.
    header = "report_month,banks_live,volume_mn,value_cr,volume_mom_pct,value_mom_pct,avg_txn_value_rs,volume_yoy_pct"
    monthly_rows = [f"{month(i)},9,100,900,{i % 3},{i % 2},90,NaN" for i in range(8)]
    monthly_rows[6] = "2023-10-01,9,100,900,80,40,90,NaN"
    files = {
        "monthly.csv": "\n".join([header, *monthly_rows]),
        "systems.csv": "report_month,payment_system,volume_mn,value_cr\n2023-04-01,UPI,1,2",
        "news.csv": 'headline,date,url\n"Two\nlines","May 4, 2023",/a',
    }
    write_files(
        tmp_path, {name: text.encode("utf-8-sig") for name, text in files.items()}
    )

    def run_cli(command: str) -> None:
        main(command.replace("@", f"{tmp_path}/").split())

    run_cli("load-csv @monthly.csv @systems.csv @warehouse --articles @news.csv")
    run_cli("detect @warehouse @anomalies")
    run_cli("report @anomalies @reports")
    capsys.readouterr()
    run_cli("describe @reports")

    news_df = Store(spark, f"{tmp_path}/warehouse").read("fact_news_sentiment")
    actual_df = news_df.select("date_id", "headline", "fraud_type", "article_url")
    assert_same_rows(actual_df, [(2, "Two\nlines", "not_fraud", "/a")])
    [anomaly] = Store(spark, f"{tmp_path}/reports").read("anomaly_report").collect()
    assert (anomaly.month_label, anomaly.volume_mom_text) == ("October 2023", "+80.00%")
    assert anomaly.context.startswith("Festival season")
    description = json.loads(capsys.readouterr().out)
    assert list(description["tables"]) == [
        "anomaly_chart_series",
        "anomaly_report",
        "anomaly_summary",
    ]


def test_query_command_publishes_result(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            "fraud_type_counts",
            sample_dir,
            "--output",
            str(tmp_path),
            "--file-format",
            "json",
        ]
    )
    assert Store(spark, str(tmp_path)).read("fraud_type_counts").count() == 7


def test_stream_command_processes_available_files(spark, tmp_path):
    write_feed(
        tmp_path / "inbox" / "first.parquet",
        "system_figures",
        [(1, month(0), "UPI", 1, 1)],
    )
    main(["stream", "system_figures", str(tmp_path / "inbox"), str(tmp_path / "out")])
    assert (
        Store(spark, str(tmp_path / "out"))
        .read("live_system_panel")
        .first()
        .share_of_volume_pct
        == 100
    )


def test_unknown_query_is_rejected_before_spark_starts():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
