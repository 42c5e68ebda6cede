"""Tests that the shared k-mer join stays small for large groups of texts."""

from tests.llm.support import collect_column_by_id, documents, generate_text
from trendmill.llm import near_duplicates


def test_boilerplate_is_looked_up_per_batch_not_per_text(spark, monkeypatch):
    join_groups = near_duplicates.join_groups
    join_sizes = []

    def record_join_size(rows, groups, key, spread_by):
        joined = join_groups(rows, groups, key, spread_by)
        if key == "kmer":
            join_sizes.append(joined.count())
        return joined

    monkeypatch.setattr(near_duplicates, "join_groups", record_join_size)
    docs = documents(
        spark,
        [f"{generate_text('footer', 60)} {generate_text(n, 20)}" for n in range(600)],
    )
    assert collect_column_by_id(
        near_duplicates.with_duplicate_classes(docs), "class_id"
    ) == list(range(600))
    assert 0 < sum(join_sizes) < 600


def test_shared_text_is_looked_up_per_passage_not_per_kmer(spark, monkeypatch):
    join_groups = near_duplicates.join_groups
    join_sizes = []

    def record_join_size(rows, groups, key, spread_by):
        joined = join_groups(rows, groups, key, spread_by)
        if key == "kmer":
            join_sizes.append(joined.count())
        return joined

    monkeypatch.setattr(near_duplicates, "join_groups", record_join_size)
    passages = [
        f"{generate_text('footer', 60)} {generate_text(n, 40)}" for n in range(150)
    ]
    docs = documents(
        spark,
        [f"{passage} {suffix}" for passage in passages for suffix in ("one", "two")],
    )
    classes = collect_column_by_id(
        near_duplicates.with_duplicate_classes(docs), "class_id"
    )
    assert classes == [n - n % 2 for n in range(300)]
    assert 0 < sum(join_sizes) < 600
