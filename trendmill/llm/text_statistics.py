"""Document-level text statistics, and the threshold conditions quality models learn from them."""

import string
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.llm.arrays import (
    coverage_mask,
    list_sums,
    parent_indices,
    hash64,
    struct_array,
    rolling_hashes,
)
from trendmill.llm.frames import map_shards, with_struct_fields
from trendmill.llm.words import (
    CASE_SENSITIVE,
    TokenizedTexts,
    split_words,
    text_bytes,
    word_frequencies,
)

REPEAT_WINDOW = 5
MAX_TRAINING_ROWS = 50_000

# Maps each character count column to the UTF-8 leading bytes of the characters it counts.
_CHARACTER_CLASSES = {
    "word_chars": [
        byte
        for byte in [*range(0x80), *range(0xC0, 0x100)]
        if chr(byte) not in string.whitespace
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_punctuation": list(string.punctuation.encode()),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
}
COUNT_COLUMNS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
)

# Features available to conditions, as SQL expressions over the count columns.
FEATURES = {
    "words": "CAST(n_words AS DOUBLE)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "line_length": "n_words / greatest(n_lines, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "top_word_share": "greatest(n_top_word - 1, 0) / greatest(n_words, 1)",
}


class Condition(NamedTuple):
    """A threshold predicate: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def test(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def rule_column(rule: Rule) -> Column:
    """Return a boolean column that is true where all conditions hold. Requires COUNT_COLUMNS."""
    return reduce(
        and_,
        (condition.test(F.expr(FEATURES[condition.feature])) for condition in rule),
    )


def rule_mask(rule: Sequence[Condition], sample: pd.DataFrame) -> np.ndarray:
    """Return a boolean mask of the `labelled_sample` rows that satisfy all conditions."""
    masks = (condition.test(sample[condition.feature].to_numpy()) for condition in rule)
    return reduce(and_, masks, np.ones(len(sample), bool))


def format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the COUNT_COLUMNS computed from `text`. All are zero for null or empty text.

    Words are split on ASCII whitespace and compared case-sensitively. Characters are code points.
    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by any 5-gram that occurs more than once in the text.
    `n_top_word` is the count of the most frequent word.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_struct_fields(
        docs, map_shards(_compute_shard_statistics, schema, "text")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> pd.DataFrame:
    """Return the FEATURES and a `good` flag for up to `max_rows` labelled documents.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Other values and null ids are
    ignored, and an id with both labels counts as bad. Rows are sampled and ordered by a hash of the
    id, so the result is independent of partitioning. Statistics are computed only for the sampled
    documents, and no text is shuffled.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    stats = with_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    features = stats.select(
        F.xxhash64("doc_id").alias("draw"),
        *(F.expr(sql_expr).alias(name) for name, sql_expr in FEATURES.items()),
        "good",
    )
    sample = (
        features.distinct()
        .orderBy(*features.columns)
        .limit(max_rows)
        .toArrow()
        .to_pandas()
    )
    return sample.drop(columns="draw")


def _compute_shard_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts, CASE_SENSITIVE)
    data, offsets = text_bytes(texts)
    histogram = np.bincount(
        parent_indices(offsets) * 256 + data, minlength=len(texts) * 256
    )
    histogram = histogram.reshape(len(texts), 256)
    n_lines, n_distinct_lines = _count_lines(texts)
    text_idx, _, word_counts = word_frequencies(words)
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, text_idx, word_counts)
    return struct_array(
        n_words=np.diff(words.bounds),
        **{
            name: histogram[:, lead_bytes].sum(axis=1)
            for name, lead_bytes in _CHARACTER_CLASSES.items()
        },
        n_lines=n_lines,
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words),
        n_distinct_words=np.bincount(text_idx, minlength=len(texts)),
        n_top_word=n_top_word,
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    text_idx = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
    line_ids = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    _, first_idx = np.unique(text_idx * len(lines) + line_ids, return_index=True)
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        text_idx[first_idx], minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    # Salt word hashes with the text index so that n-grams only match within the same text.
    salted_hashes = hash64(
        parent_indices(words.bounds) * len(words.vocabulary) + words.ids
    )
    ngram_hashes = rolling_hashes(salted_hashes, REPEAT_WINDOW)
    order = np.argsort(ngram_hashes)
    duplicate_idx = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    starts = np.concatenate([order[duplicate_idx], order[duplicate_idx + 1]])
    return list_sums(
        coverage_mask(starts, starts + REPEAT_WINDOW, len(words.ids)), words.bounds
    )
