"""Check that corpus queries with a SQL equivalent match the reference SQL results exactly."""

from __future__ import annotations

import pytest

from tests.support import assert_equals_table, run_sql
from tillwright.llm import queries


@pytest.mark.parametrize("data_dir", ["sample_dir"], indirect=True)
@pytest.mark.parametrize(
    "query",
    [queries.benchmark_contamination, queries.text_duplicates, queries.url_verdicts],
)
def test_query_matches_reference_sql(result_of, data_dir, query):
    assert_equals_table(result_of(query, data_dir), run_sql(data_dir, query.__name__))
