"""Test rank/select and fill-in-the-middle output against a regex reference, including round trips."""

import hashlib
import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    table,
)
from tests.support import collect_sorted_tuples
from trendmill.llm import queries
from trendmill.llm.fill_in_middle import InfillingConfig, restore_text, with_infilling
from trendmill.llm.tables import read_corpus_table
from trendmill.llm.unit_marks import UnitIndex, pack_uint64_words
from trendmill.llm.words import text_bytes

UNIT_PATTERNS = {
    "character": "(?s).",
    "token": "[A-Za-z]+|[^A-Za-z]",
    "line": "[^\n]*\n|[^\n]+",
}

# Characters adjacent to the ASCII letter ranges, or whose UTF-8 bytes are one bit from a letter.
BOUNDARY_CHARS = "@AZ[`az{\n\x0b\x00\x7fÁÚáúኊ𝒳"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infilling(doc_id, text, config):
    """Return the expected (n_units, form, prefix_chars, middle_chars, output) for a document."""
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.unit], text)
    digest = sha256(f"{config.seed}:{'' if doc_id is None else doc_id}")
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.marks)
        or draws[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form = "spm" if draws[3] % 100 < config.spm_percent else "psm"
    segments = dict(
        zip("psm", map(str.__add__, config.marks, (prefix, suffix, middle)))
    )
    return len(units), form, len(prefix), len(middle), "".join(map(segments.get, form))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(
            st.sampled_from(BOUNDARY_CHARS) | st.characters(codec="utf-8"), max_size=30
        )
    ),
    st.sampled_from(list(UNIT_PATTERNS)),
)
def test_rank_and_select_match_regex_unit_boundaries(texts, unit):
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    index = UnitIndex(pack_uint64_words(data), bounds, unit)
    sizes = [
        len(match.encode())
        for text in texts
        for match in re.findall(UNIT_PATTERNS[unit], text)
    ]
    ends = np.array([0, *accumulate(sizes)])
    assert index.select(np.arange(len(ends))).tolist() == ends.tolist()
    offsets = np.arange(len(data) + 1)
    assert (
        index.rank(offsets).tolist()
        == (np.searchsorted(ends, offsets, "right") - 1).tolist()
    )


@pytest.mark.parametrize(
    "how",
    [
        InfillingConfig(),
        InfillingConfig(100, 50, "character", seed=2),
        InfillingConfig(60, 100, "line", 3, "<|pre|>", "<|suf|>", "§"),
    ],
)
def test_infilling_matches_reference_and_round_trips(spark, how):
    rng = random.Random(11)
    sentinel_like = [
        "".join(rng.choices("<PSM>é\n", k=rng.randint(1, 25))) for _ in range(400)
    ]
    long_text = "\n".join(generate_text(seed, 400) for seed in range(1000))
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, *sentinel_like, long_text, "x" * 100_000], first_id=-5
    )
    rows += [*rows[:20], (None, generate_text("nameless"), None, None, None)]
    actual = with_infilling(table(spark, rows, DOCUMENTS_SCHEMA), how)
    actual = actual.withColumn("back", restore_text("output", "form", how))
    result_cols = "n_units", "form", "prefix_chars", "middle_chars", "output"
    actual = collect_sorted_tuples(actual, "doc_id", "text", "back", *result_cols)
    assert len(actual) == len(rows)
    for doc_id, text, restored, *result in actual:
        assert tuple(result) == reference_infilling(doc_id, text, how)
        assert restored == (text or "")


def test_query_hashes_match_reference_for_every_sample_document(spark, sample_dir):
    expected = []
    for doc_id, text in collect_sorted_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        *metadata, output = reference_infilling(doc_id, text, InfillingConfig())
        expected.append((doc_id, *metadata, sha256(output), sha256(text or "")))
    assert collect_sorted_tuples(queries.fill_in_middle(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "mistake",
    [
        {"percent": 101},
        {"unit": "word"},
        {"prefix_mark": ""},
        {"prefix_mark": "<S>"},
        {"prefix_mark": "##"},
        {"middle_mark": ">!"},
    ],
)
def test_rejects_invalid_or_lossy_config(mistake):
    with pytest.raises(ValueError):
        InfillingConfig(**mistake)
