"""Every query with a DuckDB reference statement must match its result on both realistic and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rubric_spark.queries import (
    intake,
    intake_sql,
    metrics,
    metrics_sql,
    preparation,
    preparation_sql,
    reporting,
    reporting_sql,
    splitting,
    splitting_sql,
    streams,
    streams_sql,
    tokens,
    tokens_sql,
)
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    intake: intake_sql,
    metrics: metrics_sql,
    preparation: preparation_sql,
    reporting: reporting_sql,
    splitting: splitting_sql,
    streams: streams_sql,
    tokens: tokens_sql,
}
CASES = [
    pytest.param(getattr(query_module, name.lower()), statement, id=name.lower())
    for query_module, sql_module in STATEMENTS.items()
    for name, statement in vars(sql_module).items()
    if name.isupper() and hasattr(query_module, name.lower())
]


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Return a (columns, rows) future per selected query. Queries run concurrently, as small jobs leave cores idle."""

    def run_query(query):
        df = query(spark.newSession(), data_dir)
        return df.columns, df.collect()

    selected = {
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    }
    with ThreadPoolExecutor(5) as pool:
        return {query: pool.submit(run_query, query) for query in selected}


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_reference_sql(results, data_dir, query, statement):
    expected_columns, expected_rows = run_sql(data_dir, statement)
    columns, rows = results[query].result()
    assert columns == expected_columns
    assert expected_rows
    assert_same_rows(rows, expected_rows)
