"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa

from tests.support import collect_sorted_tuples
from trendmill.llm.tables import CORPUS_TABLES
from trendmill.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"
BENCHMARK_SCHEMA = "item_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n",
    "x",
    "\x00 \x0b\x1c \u00a0\u2003",
    "É é 𝒳 漢字 İ\r\n\r\n",
    "!?",
]


def words(seed, count):
    """Generate seeded random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def generate_text(seed, num_words=60):
    return " ".join(words(seed, num_words))


def make_document_rows(texts, first_id=0):
    return [
        (doc_id, text, "en", f"source{doc_id % 3}", None if text is None else len(text))
        for doc_id, text in enumerate(texts, first_id)
    ]


def table(spark, rows, schema):
    column_names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(column_names)
    arrow_table = pa.table(dict(zip(column_names, map(list, columns))))
    return spark.createDataFrame(arrow_table, schema).coalesce(2)


def documents(spark, texts):
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, make_document_rows(texts), DOCUMENTS_SCHEMA)


def collect_column_by_id(df, column_name):
    """Collect a column's values as a list ordered by `doc_id`."""
    return (
        df.select("doc_id", column_name)
        .toArrow()
        .sort_by("doc_id")
        .column(1)
        .to_pylist()
    )


def assert_matches_sql(result_df, query, data_dir):
    """Assert that `result_df` matches the DuckDB query on the columns the query returns."""
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = pa.table(connection.sql(query))
    actual = result_df.select(*expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    sort_key = expected.schema.names[0]
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )


def held_out_accuracy(predictions_df, labels_df):
    """Return the fraction of labelled documents whose `good` prediction matches the label."""
    pairs = collect_sorted_tuples(
        predictions_df.join(labels_df, "doc_id"), "good", "quality"
    )
    return sum(prediction == label for prediction, label in pairs) / len(pairs)
