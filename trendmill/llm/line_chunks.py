"""Deduplicate multi-line passages across a corpus, keeping the first occurrence.

Texts are split by content-defined chunking: a rolling hash over the line hashes selects boundary
lines (winnowing, Schleimer et al., 2003). Boundaries depend only on nearby lines, so a passage is
chunked the same way wherever it appears. A chunk spans one boundary line through the next, and is
extended if the lines are short.

1. Count the digests of all chunks, which shuffles a few bytes per chunk.
2. Fetch the chunks with a duplicate digest, along with the line pairs in and around them, since a
   duplicate passage rarely starts or ends exactly on a boundary.
3. Group these candidates by content and remove all but the first occurrence in each group.

The texts are shuffled once, by document; steps 2 and 3 both read that shuffle.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.llm.arrays import rolling_hashes
from trendmill.llm.frames import join_groups, map_shards, temp_column_name, with_text
from trendmill.session import written

# Inclusive (first, last) line indices of a chunk, counting only non-blank lines.
Span = tuple[int, int]

_ROLLING_LINES = 2
_LAST_ID = 2**63 - 1
_DOCUMENT = ["doc", "version"]
_SPAN = "first: int, last: int"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting texts into chunks.

    Every window of `reach` lines contains a boundary, so a chunk has 2 to `reach + 1` lines, and a
    duplicate passage of `2 * reach + 1` lines always contains a duplicate chunk. Shorter runs also
    form a chunk once they exceed `long_words` words, so long passages are not missed between
    boundaries.

    Spans under `min_bytes` bytes (excluding newlines) can match by chance, so smaller chunks and
    line pairs are extended with adjacent lines until they reach that size. A passage is too small
    to detect only if its total size is under `min_bytes`.
    """

    reach: int = 2
    long_words: int = 50
    min_bytes: int = 40

    def __post_init__(self):
        if self.reach < 1:
            raise ValueError("reach must be positive")

    def boundaries(self, lines: list[bytes]) -> list[int]:
        """Return the boundary line indices.

        These are the first line, the last line, and the line with the minimum rolling hash in each
        window of `reach` lines.
        """
        line_hashes = [0] * (_ROLLING_LINES - 1) + [
            xxhash.xxh3_64_intdigest(line) for line in lines
        ]
        shingle_hashes = rolling_hashes(
            np.array(line_hashes, np.uint64), _ROLLING_LINES
        ).tolist()
        windows = (
            range(end - self.reach, end) for end in range(self.reach, len(lines) + 1)
        )
        selected = {min(window, key=shingle_hashes.__getitem__) for window in windows}
        return sorted(selected | {0, max(len(lines) - 1, 0)})

    def spans(self, lines: list[bytes]) -> list[Span]:
        """Return the chunk spans for a text's non-blank lines."""
        chunks = {*pairwise(self.boundaries(lines)), *self._long_runs(lines)}
        return sorted(self._grown(lines, chunks.union(self._small_pairs(lines))))

    def with_fringes(self, lines: list[bytes], repeated: list[Span]) -> list[Span]:
        """Return the repeated chunks plus nearby line pairs that may belong to the same passage."""
        long_lines = {span for span in self._long_runs(lines) if span[0] == span[1]}
        unique_lines = {line for line, _ in long_lines.difference(repeated)}
        pairs = {
            (line, line + 1)
            for first, last in repeated
            for line in range(max(first - 2 * self.reach, 0), last + 2 * self.reach)
            if line + 1 < len(lines)
        }
        return sorted(
            {*repeated, *filter(unique_lines.isdisjoint, self._grown(lines, pairs))}
        )

    def _long_runs(self, lines: list[bytes]) -> Iterator[Span]:
        """Yield minimal spans of at most `2 * reach` lines that exceed `long_words` words."""
        word_counts = [len(line.split(maxsplit=self.long_words)) for line in lines]
        first = total = 0
        for last, count in enumerate(word_counts):
            total += count
            if total > self.long_words:
                while total > self.long_words:
                    total = total - word_counts[first]
                    first = first + 1
                if last - first + 2 <= 2 * self.reach:
                    yield first - 1, last

    def _small_pairs(self, lines: list[bytes]) -> Iterator[Span]:
        """Yield adjacent line pairs under `min_bytes`.

        These are needed because chunks extended only from boundaries may overrun their passage.
        """
        for first, (line, next_line) in enumerate(pairwise(lines)):
            if len(line) + len(next_line) < self.min_bytes:
                yield first, first + 1

    def _grown(self, lines: list[bytes], spans: Iterable[Span]) -> set[Span]:
        """Return the spans, extending each small one to `min_bytes` once forward and once backward.

        Near either end of a duplicate passage, only one of the two extensions stays inside it.
        """
        offsets = [0, *accumulate(map(len, lines))]
        extended = set()
        for first, last in spans:
            if offsets[last + 1] - offsets[first] >= self.min_bytes:
                extended.add((first, last))
                continue
            if (end := offsets[first] + self.min_bytes) <= offsets[-1]:
                extended.add((first, bisect_left(offsets, end) - 1))
            if (start := offsets[last + 1] - self.min_bytes) >= 0:
                extended.add((bisect_right(offsets, start) - 1, last))
        return extended


def without_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove duplicate chunks from `text` and add `n_removed_lines`. No rows are dropped.

    Keep the occurrence with the lowest integer `doc_id` (nulls last), then the earliest line, so
    the first occurrence of every line is preserved. Lines are split on line feeds and compared byte
    for byte. Blank lines are ignored when matching and deleted only inside a removed chunk. Rows
    with the same id and text count as one document rather than duplicates. Null texts stay null.
    """
    count_col = temp_column_name()
    return (
        _cleaned(docs, chunking, count_col)
        .withColumn("n_removed_lines", F.col(count_col))
        .drop(count_col)
    )


def drop_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Like `without_repeated_chunks`, but add no column and drop documents that become blank."""
    count_col = temp_column_name()
    deduped_df = _cleaned(docs, chunking, count_col)
    return deduped_df.filter((F.col(count_col) == 0) | F.col("text").rlike(r"\S")).drop(
        count_col
    )


def _cleaned(docs: DataFrame, chunking: ChunkingConfig, count_col: str) -> DataFrame:
    """Return the documents with deduplicated text and the removed line count in `count_col`."""
    key_cols = [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc"),
        F.xxhash64("text").alias("version"),
    ]
    keyed_df = docs.select(*key_cols, "text")
    texts_df = keyed_df.repartition(*_DOCUMENT).dropDuplicates(_DOCUMENT)
    candidates_df = _find_duplicate_candidates(keyed_df, chunking).hint("merge")
    first_spans_df = _find_first_occurrences(
        texts_df.join(candidates_df, _DOCUMENT), chunking
    ).hint("merge")
    # Shuffle the other columns separately so that both joins can reuse one shuffle of the texts.
    metadata_df = docs.select(
        *key_cols, F.struct("*").withField("text", F.lit(None)).alias("row")
    )
    text_col = temp_column_name()
    result_df = (
        texts_df.join(metadata_df.hint("merge"), _DOCUMENT)
        .join(candidates_df, _DOCUMENT, "left")
        .join(first_spans_df, _DOCUMENT, "left")
        .withColumn("cut", _remove_duplicate_spans(chunking))
        .selectExpr(
            "row.*",
            f"coalesce(cut.text, text) AS {text_col}",
            f"cut.lines AS {count_col}",
        )
    )
    return with_text(result_df, F.col(text_col), changed=F.col(count_col) > 0).drop(
        text_col
    )


def _non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def _to_bytes_array(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _span_bytes(lines: list[bytes], span: Span) -> bytes:
    return b"\n".join(lines[span[0] : span[1] + 1])


def _digest(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) - 2**63


def _to_span_lists(spans: pa.Array) -> list[list[Span]]:
    return [
        [(span["first"], span["last"]) for span in row or []]
        for row in spans.to_pylist()
    ]


def _chunk_list_type(name: str, kind: pa.DataType) -> pa.DataType:
    return pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32(), name: kind}))


def _collect_spans_by_document(chunks_df: DataFrame, name: str) -> DataFrame:
    return chunks_df.groupBy(*_DOCUMENT).agg(
        F.collect_set(F.struct("first", "last")).alias(name)
    )


def _find_duplicate_candidates(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each document's `repeated` spans: chunks whose digest is not unique in the corpus."""

    def hash_chunks(shard: pa.Array) -> pa.Array:
        chunks = [
            [
                (*span, _digest(_span_bytes(lines, span)))
                for span in chunking.spans(lines)
            ]
            for lines in map(_non_blank_lines, _to_bytes_array(shard))
        ]
        return pa.array(chunks, _chunk_list_type("digest", pa.int64()))

    chunks_col = map_shards(
        hash_chunks, f"array<struct<{_SPAN}, digest: long>>", "text"
    )
    doc_chunks_df = texts.select(*_DOCUMENT, chunks_col.alias("chunks"))
    chunks_df = written(doc_chunks_df.select(*_DOCUMENT, F.inline("chunks")))
    duplicates_df = written(chunks_df.groupBy("digest").count().filter("count > 1"))
    return written(
        _collect_spans_by_document(
            join_groups(chunks_df, duplicates_df, "digest", "doc"), "repeated"
        )
    )


def _find_first_occurrences(
    candidates_df: DataFrame, chunking: ChunkingConfig
) -> DataFrame:
    """Return each document's `firsts`: candidate chunks and pairs with no earlier exact match."""

    def extract_chunks(shard: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = [
            [
                (*span, _span_bytes(lines, span))
                for span in chunking.with_fringes(lines, repeated)
            ]
            for lines, repeated in zip(
                map(_non_blank_lines, _to_bytes_array(shard)), _to_span_lists(spans)
            )
        ]
        return pa.array(chunks, _chunk_list_type("content", pa.binary()))

    chunks_col = map_shards(
        extract_chunks, f"array<struct<{_SPAN}, content: binary>>", "text", "repeated"
    )
    chunks_df = candidates_df.withColumn("chunks", chunks_col).select(
        *_DOCUMENT, F.inline("chunks")
    )
    first_spans_df = chunks_df.groupBy("content").agg(
        F.min(F.struct(*_DOCUMENT, "first", "last")).alias("at")
    )
    return _collect_spans_by_document(first_spans_df.select("at.*"), "firsts")


def _remove_duplicate_spans(chunking: ChunkingConfig) -> Column:
    """Remove the candidate spans that are not first occurrences.

    Return a struct column of the new `text` (null if unchanged) and the number of `lines` removed.
    """

    def dedup_text(
        text: bytes, repeated: list[Span], first_spans: list[Span]
    ) -> tuple[bytes | None, int]:
        lines = text.split(b"\n")
        line_indices = [i for i, line in enumerate(lines) if line.strip()]
        duplicates = set(chunking.with_fringes(_non_blank_lines(text), repeated)) - set(
            first_spans
        )
        removed = {
            i
            for first, last in duplicates
            for i in range(line_indices[first], line_indices[last] + 1)
        }
        remaining_lines = (line for i, line in enumerate(lines) if i not in removed)
        return b"\n".join(remaining_lines) if removed else None, len(removed)

    def dedup_shard(
        texts: pa.Array, repeated: pa.Array, first_spans: pa.Array
    ) -> pa.Array:
        results = map(
            dedup_text,
            _to_bytes_array(texts),
            _to_span_lists(repeated),
            _to_span_lists(first_spans),
        )
        return pa.array(results, pa.struct({"text": pa.string(), "lines": pa.int64()}))

    candidate_text = F.when(F.col("repeated").isNotNull(), F.col("text"))
    return map_shards(
        dedup_shard, "text string, lines long", candidate_text, "repeated", "firsts"
    )
