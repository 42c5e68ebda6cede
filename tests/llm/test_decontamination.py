"""Test the FM-index and removal spans against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import BENCHMARK_SCHEMA, documents, generate_text, table
from tests.support import collect_sorted_tuples
from trendmill.llm.decontamination import decontaminate, with_contamination
from trendmill.llm.fm_index import FMIndex, build_suffix_array

SYMBOL_LISTS = st.lists(st.sampled_from([1, 2, 70_000]), max_size=200)


@settings(deadline=None)
@given(SYMBOL_LISTS)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )


@settings(deadline=None)
@given(
    SYMBOL_LISTS,
    st.lists(st.sampled_from([-1, 1, 2, 3, 70_000]), min_size=1, max_size=4),
)
def test_search_and_locate_find_every_occurrence(symbols, pattern):
    index = FMIndex(np.array([*symbols, 0]))
    (start,), (end,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected_offsets = [
        n for n in range(len(symbols)) if symbols[n : n + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(start, end))) == expected_offsets


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 100}])
def test_contamination_matches_brute_force_for_any_shard_and_block_size(spark, sizes):
    rng = random.Random(8)
    items = [rng.choices("abcdé", k=rng.randint(3, 8)) for _ in range(14)]
    texts = [rng.choices("abcdéx", k=rng.randint(0, 40)) for _ in range(80)] * 2
    expected = []
    for doc_id, text in enumerate(texts):
        hit_positions, item_ids = set(), set()
        for item_id, item in enumerate(items):
            ngram_size = min(len(item), 4)
            ngrams = [
                item[n : n + ngram_size] for n in range(len(item) - ngram_size + 1)
            ]
            for start in (
                n for n in range(len(text)) if text[n : n + ngram_size] in ngrams
            ):
                hit_positions.update(range(start, start + ngram_size))
                item_ids.add(str(item_id))
        expected.append(
            (doc_id, len(hit_positions), sorted(item_ids), sorted(hit_positions))
        )

    benchmark_df = table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA)
    result_df = with_contamination(
        documents(spark, map(" ".join, texts)), benchmark_df, 4, **sizes
    )
    for row, expected_row in zip(sorted(result_df.collect()), expected, strict=True):
        spans = row.removal_spans
        hit_positions = [
            n for span in spans for n in range(span.first_word, span.end_word)
        ]
        assert (row.doc_id, row.n_hit, row.item_ids, hit_positions) == expected_row
        assert all(
            prev.end_word < curr.first_word for prev, curr in zip(spans, spans[1:])
        )
        assert all(
            span[2:] == (2 * span.first_word, 2 * span.end_word - 1) for span in spans
        )


def test_drops_contaminated_documents_and_removes_minor_overlaps(spark):
    long_text = generate_text("long", 200)
    texts = [
        "Where is Élan?",
        f"𝒳 WHERE-is Élan {long_text}: where is Élan!",
        long_text,
        "where is",
        None,
    ]
    benchmark_df = table(spark, [(None, "where is Élan"), (1, None)], BENCHMARK_SCHEMA)
    actual = collect_sorted_tuples(
        decontaminate(documents(spark, texts), benchmark_df),
        "doc_id",
        "text",
        "n_chars",
    )
    cleaned = f"𝒳  {long_text}: !"
    assert actual == [
        (1, cleaned, len(cleaned)),
        (2, long_text, len(long_text)),
        (3, "where is", 8),
        (4, None, None),
    ]
