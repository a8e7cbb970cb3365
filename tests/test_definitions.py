"""Test that every query with a SQL definition returns exactly the same rows as that definition."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from searchtide.definitions import DEFINITIONS
from searchtide.registry import QUERIES
from searchtide.rules import DEFAULT_RULES, Rules
from tests.made_up import generate_edge_case_tables, write_tables
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_same_records,
    query_expected_rows,
    collect_records,
    settings,
)

# Queries whose final output must match a SQL definition with a different name.
DEFINITION_ALIASES = {
    "usage_incremental_merge": "search_usage_daily",
    "dashboard_incremental_merge": "search_dashboard",
    "stream_search_base": "search_base",
    "stream_volume_bucket": "search_volume_bucket",
    "stream_usage_daily": "computed_usage",
    "stream_attributed_orders": "attributed_orders",
    "stream_null_result_rate": "null_result_rate",
    "stream_search_to_checkout": "search_to_checkout",
    "stream_search_bursts": "search_bursts",
}
QUERIES_WITH_DEFINITIONS = [
    name for name in QUERIES if name in DEFINITIONS or name in DEFINITION_ALIASES
]


def get_definition_rows(source_dir, name):
    return query_expected_rows(source_dir, DEFINITION_ALIASES.get(name, name))


def run_selected_queries(request, spark, source_dir, rules=DEFAULT_RULES):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(query):
        kwargs = (
            {"rules": rules} if "rules" in inspect.signature(query).parameters else {}
        )
        return collect_records(query(spark, source_dir, **kwargs))

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, QUERIES[name]) for name in query_names}


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with settings(spark, NO_BROADCAST_SETTINGS):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def renamed_results(request, spark, tmp_path_factory):
    """Run queries on the edge-case tables with relabelled values and matching custom rules."""
    tables = generate_edge_case_tables()
    label_columns = {
        "search_facts": "experience",
        "attribution_events": "conversion_event_label",
    }
    for table, column in label_columns.items():
        tables[table] = [
            {**row, column: f"other {row[column]}"} for row in tables[table]
        ]
    source_dir = write_tables(tmp_path_factory.mktemp("renamed"), **tables)
    rules = Rules(experience="other primary", checkout_label="other checkout_success")
    return run_selected_queries(request, spark, source_dir, rules)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_sample_tables(sample_results, sample_dir, name):
    rows = sample_results[name].result()
    assert rows
    assert_same_records(rows, get_definition_rows(sample_dir, name))


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_edge_case_tables_without_broadcasts(awkward_results, awkward_dir, name):
    rows = awkward_results[name].result()
    assert rows
    assert_same_records(rows, get_definition_rows(awkward_dir, name))


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_edge_case_tables_with_custom_rules(renamed_results, awkward_dir, name):
    expected = get_definition_rows(awkward_dir, name)
    for row in expected:
        if "experience" in row:
            row["experience"] = f"other {row['experience']}"
    assert_same_records(renamed_results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(empty_results, empty_dir, name):
    rows = empty_results[name].result()
    if name in QUERIES_WITH_DEFINITIONS:
        assert_same_records(rows, get_definition_rows(empty_dir, name))
    else:
        assert len(rows) == (15 if name == "intent_audience_overlap_approx" else 0)
