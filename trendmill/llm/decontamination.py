"""Detection and removal of benchmark contamination in training text.

Each task builds a word-level FM-index over one document shard at a time, runs a backward search
for every benchmark window (n-gram), locates the matches and merges them into removal spans. The
benchmark is broadcast in size-checked blocks, which are matched against each index sequentially.
The corpus is therefore scanned once and never shuffled, regardless of benchmark size.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.llm.arrays import (
    coverage_mask,
    list_array,
    list_sums,
    parent_indices,
    expand_ranges,
    struct_array,
)
from trendmill.llm.fm_index import FMIndex
from trendmill.llm.frames import (
    SHARD_BYTES,
    partition_into_blocks,
    iter_broadcast_values,
    map_shards,
    sanitize_text,
    temp_column_name,
    with_struct_fields,
    with_text,
)
from trendmill.llm.words import ALPHANUMERIC, TokenizedTexts, split_words, text_bytes

WINDOW_WORDS = 13
BLOCK_BYTES = 8 << 20

# A document is contaminated if at least this percentage of its words match the benchmark.
CONTAMINATED_PERCENT = 5

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_MATCH_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, removal_spans {_SPANS_TYPE}"
)


class _BenchmarkWindows(NamedTuple):
    """The windows of one benchmark block. Each is `word_ids[start:start + length]` of one item."""

    vocabulary: pa.Array
    word_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contaminated_percent: int = CONTAMINATED_PERCENT,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids`, `removal_spans` and `contaminated` to the documents.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of a benchmark item's `text`, or the whole item if shorter.
    A word is a hit if any window match covers it. A span is a maximal run of hits, given as
    end-exclusive word and code point offsets. `item_ids` holds the distinct `item_id` values of
    matching items as sorted strings; items with a null ID produce hits but are not listed. Null and
    empty texts, in documents or items, have no words and match nothing.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    broadcasts = [
        docs.sparkSession.sparkContext.broadcast(
            tuple(_build_windows(block, window_words))
        )
        for block in partition_into_blocks(items.distinct(), item_bytes, block_bytes)
    ]

    def search(texts: pa.Array) -> pa.Array:
        return _search_shard(
            texts,
            (_BenchmarkWindows(*block) for block in iter_broadcast_values(broadcasts)),
        )

    annotated = with_struct_fields(
        docs, map_shards(search, _MATCH_SCHEMA, "text", shard_bytes=shard_bytes)
    )
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return annotated.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= contaminated_percent * n_words),
        }
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop contaminated documents and remove the matched spans from the rest.

    `options` are passed to `with_contamination`. No columns are added, and null texts stay null.
    """
    row_col = temp_column_name()
    spans_col = temp_column_name()
    packed = docs.select(F.struct("*").alias(row_col), "text")
    clean = with_contamination(packed, benchmark, **options).where(
        ~F.col("contaminated")
    )
    unpacked = clean.select(f"{row_col}.*", F.col("removal_spans").alias(spans_col))
    return with_text(
        unpacked, _remove_spans(F.col(spans_col)), changed=F.size(spans_col) > 0
    ).drop(spans_col)


def _remove_spans(spans: Column) -> Column:
    def get_previous_end(index: Column) -> Column:
        return F.zeroifnull(F.get(spans, index - 1)["end"])

    def get_preceding_text(span: Column, index: Column) -> Column:
        return F.substr(
            "text", get_previous_end(index) + 1, span["start"] - get_previous_end(index)
        )

    trailing_text = F.substr("text", get_previous_end(F.size(spans)) + 1)
    cleaned_text = F.concat(
        F.array_join(F.transform(spans, get_preceding_text), ""), trailing_text
    )
    return F.when(F.size(spans) > 0, cleaned_text).otherwise(F.col("text"))


def _build_windows(block: DataFrame, window_words: int) -> _BenchmarkWindows:
    item_ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
    words = split_words(texts, ALPHANUMERIC)
    counts = np.diff(words.bounds)
    lengths = np.minimum(counts, window_words)
    starts, items = expand_ranges(
        words.bounds[:-1], np.where(counts > 0, counts - lengths + 1, 0)
    )
    return _BenchmarkWindows(
        words.vocabulary, words.ids, starts, lengths[items], items, item_ids
    )


def _search_shard(texts: pa.Array, benchmark: Iterable[_BenchmarkWindows]) -> pa.Array:
    """Search a shard, ending each text with a unique sentinel so matches cannot span texts."""
    words = split_words(texts, ALPHANUMERIC)
    n_texts = len(texts)
    index = FMIndex(
        np.insert(words.ids + n_texts, words.bounds[1:], np.arange(n_texts))
    )
    is_hit = np.zeros(len(words.ids), bool)
    match_tables = []
    for windows in benchmark:
        occurrences, phrase_items = _find_occurrences(words, index, windows)
        is_hit |= coverage_mask(occurrences["start"], occurrences["end"], len(is_hit))
        matches = occurrences[["text", "phrase"]].drop_duplicates().merge(phrase_items)
        text_idx, item_idx = np.unique(matches[["text", "item"]].to_numpy(), axis=0).T
        match_tables.append(
            pa.table({"text": text_idx, "item_id": windows.item_ids.take(item_idx)})
        )
    text_idx, item_id = pa.concat_tables(match_tables).sort_by("text").columns
    return struct_array(
        n_words=np.diff(words.bounds),
        n_hit=list_sums(is_hit, words.bounds),
        item_ids=list_array(
            item_id.combine_chunks(), np.searchsorted(text_idx, range(n_texts + 1))
        ),
        removal_spans=_merge_hit_spans(texts, words, is_hit),
    )


def _find_occurrences(
    words: TokenizedTexts, index: FMIndex, windows: _BenchmarkWindows
) -> tuple[pd.DataFrame, ...]:
    """Return each matched phrase's word offsets in the shard, and a phrase-to-item mapping."""
    n_texts = len(words.bounds) - 1
    text_idx = parent_indices(words.bounds)
    symbols = pc.add(
        pc.index_in(windows.vocabulary, words.vocabulary), n_texts
    ).fill_null(-1)
    first, end = index.search(
        symbols.to_numpy()[windows.word_ids], windows.starts, windows.lengths
    )

    # Identical windows have the same FM-index rows and length; deduplicate to locate each once.
    has_match = first < end
    matches = np.column_stack([first, end - first, windows.lengths])[has_match]
    phrases, window_to_phrase = np.unique(matches, axis=0, return_inverse=True)
    rows, phrase_idx = expand_ranges(phrases[:, 0], phrases[:, 1])
    start = np.searchsorted(np.arange(len(text_idx)) + text_idx, index.locate(rows))
    occurrences = {
        "phrase": phrase_idx,
        "start": start,
        "end": start + phrases[phrase_idx, 2],
    }
    phrase_items = {"phrase": window_to_phrase, "item": windows.items[has_match]}
    return (
        pd.DataFrame(occurrences).assign(text=text_idx[start]),
        pd.DataFrame(phrase_items).drop_duplicates(),
    )


def _merge_hit_spans(
    texts: pa.Array, words: TokenizedTexts, is_hit: np.ndarray
) -> pa.Array:
    """Merge consecutive matched words into maximal spans within each text."""
    continues_span = np.zeros(len(is_hit) + 1, bool)
    continues_span[1:-1] = is_hit[1:] & is_hit[:-1]
    continues_span[words.bounds] = False
    first = np.flatnonzero(is_hit & ~continues_span[:-1])
    last = np.flatnonzero(is_hit & ~continues_span[1:])
    span_offsets = np.searchsorted(first, words.bounds)
    text_idx = parent_indices(span_offsets)

    data, text_offsets = text_bytes(texts)
    byte_offsets = np.stack(
        [text_offsets[text_idx], words.starts[first], words.ends[last]]
    )
    text_start, start, end = byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )
    spans = struct_array(
        first_word=first - words.bounds[text_idx],
        end_word=last + 1 - words.bounds[text_idx],
        start=start - text_start,
        end=end - text_start,
    )
    return list_array(spans, span_offsets)
