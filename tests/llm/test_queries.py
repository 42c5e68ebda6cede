"""Tests that built-in queries match their reference SQL and have the expected physical plans."""

import re

import pytest

from tests.llm.support import assert_matches_sql
from tests.support import get_physical_plan
from trendmill.llm import queries

SQL_BY_QUERY = {
    queries.quality_verdicts: queries.BASE_QUALITY_SQL,
    queries.license_scan: queries.BASE_LICENSES_SQL,
    queries.url_verdicts: queries.URL_RULE_MATCHES_SQL,
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.token_counts,
        queries.quality_verdicts,
        queries.personal_data_spans,
        queries.license_scan,
        queries.quality_scores,
        queries.benchmark_contamination,
        queries.fill_in_middle,
    ],
)
def test_scan_prunes_columns_and_runs_one_arrow_eval_without_shuffle(
    spark, sample_dir, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert re.findall("Exchange|Join|ArrowEvalPython|BatchEvalPython", plan) == [
        "ArrowEvalPython"
    ]
    assert "struct<doc_id:bigint,text:string>" in plan
