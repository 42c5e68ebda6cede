"""Test passage deduplication using injected duplicates and a brute-force search."""

import random
from itertools import pairwise

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_column_by_id,
    documents,
    generate_text,
    table,
    words,
)
from tests.support import get_physical_plan, collect_sorted_tuples
from trendmill.llm import line_chunks
from trendmill.llm.line_chunks import (
    ChunkingConfig,
    drop_repeated_chunks,
    without_repeated_chunks,
)
from trendmill.llm.tables import read_corpus_table


def lines(seed, count):
    return [generate_text(f"{seed}/{i}", 8) for i in range(count)]


def deduplicate_texts(spark, texts):
    return collect_column_by_id(
        without_repeated_chunks(documents(spark, texts)), "text"
    )


def assert_duplicate_passages_removed(spark, passages):
    rng, texts, expected = random.Random(6), [], []
    for i, passage in enumerate(passages):
        for copy_index in range(2):
            before, after = (
                [
                    generate_text(
                        f"{i}/{copy_index}/{side}/{n}", rng.choice([2, 8, 60])
                    )
                    for n in range(count)
                ]
                for side, count in enumerate(rng.choices(range(5), k=2))
            )
            texts.append("\n".join(before + passage + after))
            expected.append("\n".join(before + after) if copy_index else texts[-1])
    assert deduplicate_texts(spark, texts) == expected


def test_later_chunk_boundaries_are_stable_after_insertion():
    config = ChunkingConfig(reach=4)
    passage = [line.encode() for line in lines("passage", 60)]
    inner_spans = {span for span in pairwise(config.boundaries(passage)) if span[0] > 4}
    assert (
        all(1 <= end - start <= 4 for start, end in inner_spans)
        and len(inner_spans) > 10
    )
    for shift in range(1, 9):
        shifted = config.boundaries(
            [line.encode() for line in lines(shift, shift)] + passage
        )
        assert inner_spans <= {
            (start - shift, end - shift) for start, end in pairwise(shifted)
        }


def test_removes_duplicate_passages_of_five_or_more_lines_at_any_offset(spark):
    rng, texts, expected = random.Random(4), [], []
    for i in range(400):
        passage = lines(i % 200, 5 + i % 4)
        before, after = (lines((i, side), rng.randint(0, 5)) for side in "ab")
        texts.append("\n".join(before + passage + after))
        expected.append(texts[-1] if i < 200 else "\n".join(before + after))
    assert deduplicate_texts(spark, texts) == expected


def test_removes_duplicate_passages_over_fifty_words_regardless_of_line_count(spark):
    rng, texts, expected = random.Random(5), [], []
    for i in range(150):
        passage = words(i, 51)
        line_breaks = [0, *sorted(rng.sample(range(6, 46, 6), i % 4)), 51]
        wrapped = [" ".join(passage[start:end]) for start, end in pairwise(line_breaks)]
        for copy_index in range(2):
            before, after = (
                lines((i, copy_index, side), rng.randint(1, 3)) for side in "ab"
            )
            texts.append("\n".join(before + wrapped + after))
            expected.append("\n".join(before + after) if copy_index else texts[-1])
    assert deduplicate_texts(spark, texts) == expected


@pytest.mark.parametrize("width", [5, 13, 14, 19])
def test_fully_removes_long_duplicate_passages_of_two_word_lines(spark, width):
    menus = [
        [f"{menu} {item}".ljust(width, "x") for item in range(60)] for menu in range(20)
    ]
    assert_duplicate_passages_removed(spark, menus)


def test_removes_short_leading_and_trailing_lines_of_duplicate_passage(spark):
    passages = []
    for i in range(100):
        n_head, n_tail = divmod(i, 10)
        short_lines = [f"{i}/{n}" for n in range(n_head + n_tail)]
        passages.append(
            [
                *short_lines[:n_head],
                generate_text(i, 51 - len(short_lines)),
                *short_lines[n_head:],
            ]
        )
    assert_duplicate_passages_removed(spark, passages)


def test_removes_five_line_duplicates_only_if_at_least_forty_bytes(spark):
    passages = [[f"{i:06}/{n}" for n in range(5)] for i in range(50)]
    assert_duplicate_passages_removed(spark, passages)
    too_small = "\n".join(passages[0])[:-1]
    texts = [
        too_small,
        too_small,
        *(f"{generate_text(n)}\n{too_small}\n{generate_text(n + 2)}" for n in range(2)),
    ]
    assert deduplicate_texts(spark, texts) == texts


def test_keeps_short_duplicate_lines_and_removes_long_ones(spark):
    texts = [
        "\n".join([generate_text(f"{i}a"), shared_text, generate_text(f"{i}b", 5)])
        for i, shared_text in enumerate(
            [generate_text(1, 50), generate_text(2, 51), "Yes.\nNo.\nYes."] * 2
        )
    ]
    actual = collect_column_by_id(
        without_repeated_chunks(documents(spark, texts)), "n_removed_lines"
    )
    assert actual == [0, 0, 0, 0, 1, 0]


def test_removes_duplicates_within_document_ignoring_blank_lines(spark):
    passage = lines("passage", 6)
    middle = lines("middle", 2)
    text = "\n".join([*passage, *middle, "", "\n \n".join(passage), ""])
    assert deduplicate_texts(spark, [text]) == ["\n".join([*passage, *middle, "", ""])]


def test_hash_collisions_do_not_remove_distinct_passages(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_digest", lambda content: 0)
    texts = ["\n".join(lines(i % 5, 6)) for i in range(6)]
    assert deduplicate_texts(spark, texts) == [*texts[:5], ""]


def test_keeps_boilerplate_only_in_first_document(spark):
    texts = ["\n".join([generate_text(i, 9), *lines("footer", 5)]) for i in range(700)]
    assert deduplicate_texts(spark, texts) == [
        texts[0],
        *(generate_text(i, 9) for i in range(1, 700)),
    ]


def test_drops_emptied_documents_but_keeps_duplicate_rows_and_empty_texts(spark):
    text = "\n".join(lines("copy", 4))
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (6, text),
        (6, "other"),
        (7, ""),
        (8, None),
    ]
    docs_df = table(spark, [(*row, None, None, -1) for row in rows], DOCUMENTS_SCHEMA)
    actual = collect_sorted_tuples(
        drop_repeated_chunks(docs_df), "doc_id", "text", "n_chars"
    )
    assert actual == [(*row, -1) for row in [*rows[1:3], *rows[4:]]]


def test_removes_only_previously_seen_lines_and_leaves_no_five_line_duplicates(
    spark, sample_dir
):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    result_df = without_repeated_chunks(docs_df)
    rows = sorted(result_df.collect())
    seen_lines, seen_windows = set(), set()
    for text, row in zip(collect_column_by_id(docs_df, "text"), rows, strict=True):
        input_lines, output_lines = text.split("\n"), row.text.split("\n")
        assert set(input_lines) - seen_lines <= set(
            output_lines
        ) and row.n_chars == len(row.text)
        windows = set(zip(*(output_lines[shift:] for shift in range(5))))
        assert not windows & seen_windows
        seen_lines.update(input_lines)
        seen_windows.update(windows)
    assert 50 < sum(row.n_removed_lines > 0 for row in rows) < 300
    assert "ReusedExchange" in get_physical_plan(result_df)
