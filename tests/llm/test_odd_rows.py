"""Edge case tests for every operator and stage.

Covers nulls, duplicates, a very long text, column name collisions and empty input.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    table,
)
from trendmill.llm.decontamination import with_contamination
from trendmill.llm.fill_in_middle import with_infilling
from trendmill.llm.licenses import load_builtin_signatures, with_licenses
from trendmill.llm.line_chunks import without_repeated_chunks
from trendmill.llm.main_text import with_main_text
from trendmill.llm.mixing import with_mixing_profile, with_selection
from trendmill.llm.near_duplicates import with_duplicate_classes
from trendmill.llm.personal_data import redact, with_personal_data
from trendmill.llm.quality_classifier import fit_rule_ensemble, with_quality_scores
from trendmill.llm.quality_rules import learn_rules, with_quality_verdicts
from trendmill.llm.queries import URL_RULES
from trendmill.llm.tokens import read_piece_scores, with_token_counts
from trendmill.llm.url_filter import create_rule_table, with_url_verdicts

# Column names that operators use internally or in their output, plus names that need escaping.
INTERNAL_COLUMNS = (
    "doc version row count bucket digest label cell spans first a.b `".split()
)
RESULT_COLUMNS = (
    "n_words score kept class_id n_tokens probability host item_ids form output".split()
)


def make_labels(docs):
    return docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")


def make_benchmark_items(docs):
    return docs.filter("doc_id < 9").selectExpr("doc_id AS item_id", "text")


OPERATORS = {
    "tokens": lambda docs: with_token_counts(docs, read_piece_scores()),
    "selection": lambda docs: with_selection(with_mixing_profile(docs)),
    "verdicts": lambda docs: with_quality_verdicts(
        docs, learn_rules(docs, make_labels(docs))
    ),
    "personal data": lambda docs: redact(with_personal_data(docs)),
    "line chunks": without_repeated_chunks,
    "licenses": lambda docs: with_licenses(docs, load_builtin_signatures()),
    "scores": lambda docs: with_quality_scores(
        docs, fit_rule_ensemble(docs, make_labels(docs))
    ),
    "urls": lambda docs: with_url_verdicts(
        docs, create_rule_table(docs.sparkSession, URL_RULES)
    ),
    "contamination": lambda docs: with_contamination(docs, make_benchmark_items(docs)),
    "classes": with_duplicate_classes,
    "infilling": with_infilling,
    "main text": lambda docs: with_main_text(docs.withColumn("html", F.col("text"))),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd_documents(spark, tmp_path_factory):
    long_text = "\n".join(generate_text(i, 400) for i in range(1000))
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, *(generate_text(f"plain {n}") for n in range(20)), long_text]
    )
    rows += [
        *rows[:9],
        (None, generate_text("nameless"), None, None, None),
        (None,) * 5,
    ]
    # Simulate corrupt data with invalid UTF-8 bytes.
    corrupt_df = spark.sql("SELECT 99L, string(X'61FF20C3'), 'en', 'source0', 4L")
    docs = (
        table(spark, rows, DOCUMENTS_SCHEMA)
        .union(corrupt_df)
        .withColumn("url", F.col("text"))
    )
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    colliding_columns = dict.fromkeys(INTERNAL_COLUMNS + RESULT_COLUMNS, F.lit("own"))
    docs.withColumns(colliding_columns | {"topic": F.lit("law")}).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def results(spark, odd_documents, sample_dir):
    """Yield result futures for edge case and empty inputs, run concurrently to keep cores busy."""

    def run_transform(name, docs):
        result_df = (
            STAGES[name](spark, docs, sample_dir)
            if name in STAGES
            else OPERATORS[name](docs)
        )
        return result_df.toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        inputs = odd_documents, odd_documents.filter("lang = 'none'")
        yield {
            name: [pool.submit(run_transform, name, docs) for docs in inputs]
            for name in OPERATORS | STAGES
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_unrelated_columns(odd_documents, results, name):
    full, empty = (future.result() for future in results[name])
    assert len(full) == odd_documents.count() and len(empty) == 0
    assert full.schema.names == empty.schema.names
    assert full.schema.names[: len(odd_documents.columns)] == odd_documents.columns
    assert len(set(full.schema.names)) == len(full.schema.names)
    assert {
        value for column in INTERNAL_COLUMNS for value in full[column].to_pylist()
    } == {"own"}


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_input_columns(odd_documents, results, name):
    full, empty = (future.result() for future in results[name])
    assert 0 < len(full) <= odd_documents.count() and len(empty) == 0
    passthrough_columns = (
        INTERNAL_COLUMNS if name == "mixing" else INTERNAL_COLUMNS + RESULT_COLUMNS
    )
    assert {
        value for column in passthrough_columns for value in full[column].to_pylist()
    } == {"own"}
    assert full.schema.names == odd_documents.columns + ["target_gap"] * (
        name == "mixing"
    )
    assert set(full["topic"].to_pylist()) == {"law"}
