"""Tests for every registered query, compared with its reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reeltally.registry import all_queries, get_query_sql
from tests.awkward import edge_case_tables
from tests.support import assert_matches_sql, nothing_is_small, write_tables

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]

# These queries return summary or header rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "all_reports_resumable": 5,
    "table_quality_checks": 12,
    "sink_report": 1,
}

TEXT_FILE_QUERIES = [
    "active_users",
    "genres_of_titles",
    "youngest_zipcodes",
    "top_raters",
    "movies_in_rating_band",
    "all_reports_resumable",
    "scan_routed",
    "scan_delimited",
    "scan_tsv",
    "stream_monthly_top_raters",
]


def run_selected_queries(request, spark, data_dir):
    """Run the queries that selected tests need from this fixture and return futures by name.

    Queries on tiny tables spend most of their time waiting, so they run concurrently.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, data_root):
    return run_selected_queries(request, spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    with nothing_is_small(spark):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_null_rows(request, spark, null_dir):
    return run_selected_queries(request, spark, null_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.fixture(scope="module")
def long_names_dir(tmp_path_factory):
    tables = edge_case_tables()
    suffix = "_оценки_пользователей_за_январь_评分_" + "x" * 250
    for name in ("user_lines", "movie_lines", "rating_lines"):
        tables[name] = [
            (line_no, path + suffix, line) for line_no, path, line in tables[name]
        ]
    return write_tables(tmp_path_factory.mktemp("long-names"), tables)


@pytest.fixture(scope="module")
def on_long_names(request, spark, long_names_dir):
    return run_selected_queries(request, spark, long_names_dir)


@pytest.mark.parametrize("name", TEXT_FILE_QUERIES)
def test_supports_long_unicode_file_names(on_long_names, long_names_dir, name):
    result = on_long_names[name].result()
    assert result.num_rows > 0
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, long_names_dir, get_query_sql(QUERIES[name]))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(on_sample, data_root, name):
    assert_matches_sql(
        on_sample[name].result(), f"{data_root}/sf0.001", get_query_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_skew_handling(
    on_awkward_rows, awkward_dir, name
):
    result = on_awkward_rows[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, awkward_dir, get_query_sql(QUERIES[name]))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_null_rows(on_null_rows, null_dir, name):
    assert_matches_sql(
        on_null_rows[name].result(), null_dir, get_query_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
