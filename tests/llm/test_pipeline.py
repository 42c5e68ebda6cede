"""End-to-end pipeline tests on a corpus with injected cases for each stage."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    documents,
    generate_text,
    table,
    words,
)
from tests.support import collect_sorted_tuples
from trendmill.llm.tables import read_corpus_table
from trendmill.session import written
from trendmill.sources.tables import table_path

CLEAN_TEXTS = [generate_text(i, 48) for i in range(300)]
FOOTER = "\n".join(generate_text(f"footer {line}", 11) for line in range(5))
BENCHMARK_TEXT = generate_text("item", 20)
LINES = [generate_text(f"line {i}", 12) for i in range(40)]
INJECTED_TEXTS = {
    300: "too short",
    **{doc_id: " ### ".join(words(f"junk {doc_id}", 30)) for doc_id in range(301, 310)},
    310: f"{generate_text('first host', 30)}\n{FOOTER}",
    311: f"{FOOTER}\n{generate_text('second host', 30)}",
    312: CLEAN_TEXTS[0],
    313: f"{CLEAN_TEXTS[1]} more",
    314: f"{generate_text('leak', 25)} {BENCHMARK_TEXT}",
    315: "\n".join(LINES),
    316: "\n".join(
        f"{line} edited" if n % 13 == 0 else line for n, line in enumerate(LINES)
    ),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("planted"))
    labels = [(doc_id, int(doc_id < 300)) for doc_id in range(270, 308)]
    documents(spark, [*CLEAN_TEXTS, *INJECTED_TEXTS.values()]).write.parquet(
        table_path(data_dir, "documents")
    )
    table(spark, labels, LABELS_SCHEMA).write.parquet(table_path(data_dir, "labels"))
    table(spark, [(0, BENCHMARK_TEXT)], BENCHMARK_SCHEMA).write.parquet(
        table_path(data_dir, "benchmark")
    )
    return data_dir


def test_each_stage_removes_only_its_injected_cases(
    spark, corpus, monkeypatch, tmp_path
):
    docs, changes = read_corpus_table(spark, corpus, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, written(stage(spark, docs, corpus))
        assert docs.dtypes == input_df.dtypes
        old, new = (
            dict(collect_sorted_tuples(df, "doc_id", "text")) for df in (input_df, docs)
        )
        changes[name] = {
            doc_id: new.get(doc_id) for doc_id in old if old[doc_id] != new.get(doc_id)
        }
    assert changes == {
        "quality_rules": dict.fromkeys(range(300, 310)),
        "line_dedup": {
            311: generate_text("second host", 30),
            316: "\n".join(f"{line} edited" for line in LINES[::13]),
        },
        "near_dedup": {312: None, 313: None, 316: None},
        "decontamination": {314: None},
    }

    monkeypatch.setattr("trendmill.session.shared_folder", lambda _: str(tmp_path))
    mixed_df = corpus_pipeline.run(spark, corpus)
    assert len(list(tmp_path.iterdir())) == 1
    assert set(collect_sorted_tuples(mixed_df, *docs.columns)) < set(
        collect_sorted_tuples(docs)
    )
    assert mixed_df.count() == pytest.approx(docs.count() / 2, rel=0.2)


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup"])
def test_stage_output_is_unchanged_after_shuffle_file_loss(spark, corpus, name):
    docs = read_corpus_table(spark, corpus, "documents")
    deduplicated_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus)
    expected = sorted(deduplicated_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(deduplicated_df.collect()) == expected
