"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paytide.sources.feeds import read_feed
from tests.support import brute_force
from tests.support.awkward import make_edge_case_feeds
from tests.support.builders import write_data_folder


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A time zone with DST exposes accidental conversions of timezone-naive timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def mixed_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write a data directory with the sample figures, payments and events plus edge-case markets and payments."""
    edge_case_feeds = make_edge_case_feeds()
    feeds = {"known_events": read_feed(spark, sample_dir, "known_events").collect()}
    for name in ("monthly_figures", "system_figures", "payments"):
        feeds[name] = (
            read_feed(spark, sample_dir, name).collect() + edge_case_feeds[name]
        )
    return write_data_folder(tmp_path_factory.mktemp("mixed"), feeds)


@pytest.fixture(scope="session")
def decoded_sample(spark, sample_dir) -> list[tuple]:
    """Decode the sample workbooks with the brute-force reference implementation."""
    files = read_feed(spark, sample_dir, "workbook_files").collect()
    return [
        (file.file_path, file.market_id, *row)
        for file in files
        for row in brute_force.read_workbook_rows(file.content)
    ]


@pytest.fixture(scope="session")
def decoded_dir(decoded_sample, tmp_path_factory) -> str:
    """Write a data directory whose ``sheet_rows`` feed holds the decoded sample workbook rows."""
    rows = [row for *row, error in decoded_sample if not error]
    return write_data_folder(tmp_path_factory.mktemp("decoded"), {"sheet_rows": rows})


@pytest.fixture(scope="session")
def sample_articles(spark, sample_dir) -> list[tuple]:
    """Extract tagged articles from the sample pages with the brute-force reference implementation."""
    return [
        (
            page.page_id,
            card_no,
            headline,
            date_text,
            url,
            brute_force.fraud_type(headline),
            page.source,
            page.fetched_at,
        )
        for page in read_feed(spark, sample_dir, "news_pages")
        .filter("http_status < 400")
        .collect()
        for card_no, headline, url, date_text in brute_force.extract_page_articles(
            page.html, page.source
        )
    ]
