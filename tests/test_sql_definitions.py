"""Tests that each query with a SQL definition returns the same result as that SQL."""

import pytest

from paytide.plans.catalog import named_queries, sql_definitions
from tests.support.awkward import make_edge_case_feeds
from tests.support.background import started_ahead
from tests.support.builders import write_data_folder
from tests.support.compare import assert_same_rows, run_sql

QUERIES = named_queries()
DEFINITIONS = sql_definitions()

# Queries with a guaranteed sort order, mapped to their sort columns after market_id.
SORT_KEYS = {
    "growth_timeline": ["report_month"],
    "zscore_anomalies": ["report_month"],
    "zscore_timeline": ["report_month"],
    "ticket_size_trend": ["report_month"],
    "dominance_trend": ["report_month"],
    "fiscal_year_summary": ["financial_year"],
    "market_share_ranking": ["report_month", "volume_rank"],
}


@pytest.fixture(scope="module")
def data_dirs(spark, sample_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), make_edge_case_feeds()
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_query(name: str, data_set: str):
        result_df = QUERIES[name](spark, data_dirs[data_set])
        return result_df, result_df.collect()

    with started_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("data_set", ["sample", "awkward"])
@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(request, results, data_dirs, name, data_set):
    columns, expected = run_sql(data_dirs[data_set], DEFINITIONS[name])
    result_df, rows = results[request.node.name].result()

    assert expected
    assert result_df.columns == columns
    assert_same_rows(rows, expected)
    if name in SORT_KEYS:
        sort_values = [
            [row[key] for key in ["market_id", *SORT_KEYS[name]]] for row in rows
        ]
        assert sort_values == sorted(sort_values)
