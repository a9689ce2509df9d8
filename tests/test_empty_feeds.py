"""Tests that every query runs on empty feeds and returns its declared schema."""

import tomllib
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from paytide.plans.catalog import named_queries
from tests.support.background import started_ahead
from tests.support.builders import write_data_folder

QUERIES = named_queries()
EXPECTED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("support").joinpath("result_columns.toml").read_text()
)

# Reports that return one row per table, rule or question, even when the input is empty.
FIXED_ROW_COUNTS = {
    "check_constraints": 10,
    "full_refresh": 6,
    "load_star_schema": 5,
    "news_anomaly_correlation": 24,
    "publish_analyses": 6,
    "publish_output_files": 5,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    empty_dir = write_data_folder(tmp_path_factory.mktemp("empty"), {})

    def run_query(name: str):
        result_df = QUERIES[name](spark, empty_dir)
        return result_df.schema, result_df.collect()

    with started_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_feeds(request, results, name):
    schema, rows = results[request.node.name].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    if name in EXPECTED_COLUMNS:
        assert (
            schema.simpleString()
            == StructType.fromDDL(EXPECTED_COLUMNS[name]).simpleString()
        )
