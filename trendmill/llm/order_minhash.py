"""Order MinHash sketches of word k-mers, and alignment-based near-duplicate verification.

The sketch follows Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).

The similarity of two texts is the fraction of matching columns in their optimal word alignment:
`matches / (n + m - matches)`. An edit therefore costs one word rather than every overlapping k-mer,
and reordering a text lowers the score. Near duplicates must also pass `has_seed_coverage`: in each
text, the fraction of words covered by shared k-mers must meet the same threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trendmill.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    expand_ranges,
    run_start_mask,
    hash64,
    rolling_hashes,
)
from trendmill.llm.words import LOWER_CASE, split_words, stable_hashes

# Floating-point tolerance, so that a similarity exactly at the threshold is not rejected.
SLACK = 1e-6

_STRIP_COLUMNS = 1024
_POSITION_BITS = np.uint64(2**32 - 1)
_TAKEN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts whose k-mers have Jaccard similarity j collide on each of the `sketches` with probability
    about `j ** sketch_kmers`. With the defaults, the probability of no collision is about 1e-7 for
    a copy with 5% of its words changed at random, and about 0.002 with 10% changed.
    """

    kmer_words: int = 5
    threshold: float = 0.8
    sketches: int = 32
    sketch_kmers: int = 2

    def __post_init__(self):
        if min(self.kmer_words, self.sketches, self.sketch_kmers) < 1:
            raise ValueError("kmer_words, sketches and sketch_kmers must be positive")
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def match_share(self) -> float:
        """The minimum number of matches, as a fraction of the two texts' combined word count."""
        return self.threshold / (1 + self.threshold)


class Kmers(NamedTuple):
    """K-mer hashes for a batch of texts, in text order, with and without occurrence labels.

    The label counts earlier occurrences of the k-mer, so labelled k-mers are unique within a text.
    """

    plain: np.ndarray
    labelled: np.ndarray
    bounds: np.ndarray

    def of_text(self, number: int) -> slice:
        return slice(self.bounds[number], self.bounds[number + 1])

    def labelled_by_text(self) -> list[np.ndarray]:
        return np.split(self.labelled, self.bounds[1:-1])


def extract_word_kmers(texts: pa.Array, k: int) -> Kmers:
    """Extract k-mers of lowercased words. Texts under `k` words, even empty ones, are padded."""
    words = split_words(texts, LOWER_CASE)
    word_counts = np.diff(words.bounds)
    padded_counts = np.maximum(word_counts, k)
    padded_offsets = lengths_to_offsets(padded_counts)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[expand_ranges(padded_offsets[:-1], word_counts)[0]] = stable_hashes(
        words.vocabulary
    )[words.ids]
    starts, text_idx = expand_ranges(padded_offsets[:-1], padded_counts - k + 1)
    hashes = rolling_hashes(padded, k)[starts]

    keys = hashes ^ hash64(np.arange(len(texts)))[text_idx]
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    occurrence = np.empty(len(keys), np.uint64)
    occurrence[order] = positions - np.maximum.accumulate(
        positions * run_start_mask(keys[order])
    )
    return Kmers(
        hashes, hash64(hashes + occurrence), lengths_to_offsets(padded_counts - k + 1)
    )


def compute_order_sketches(
    kmers: Kmers, n_sketches: int, kmers_per_sketch: int
) -> np.ndarray:
    """Return one row of sketches per text, each hashing its lowest-ranked k-mers in text order.

    Each sketch ranks the labelled k-mers with a different permutation.
    """
    positions = np.arange(len(kmers.plain), dtype=np.uint64)
    hashes_with_sentinel = np.append(kmers.plain, np.uint64(0))
    result = np.empty((len(kmers.bounds) - 1, n_sketches), np.uint64)
    for sketch_idx, multiplier in enumerate(hash64(np.arange(n_sketches)) | 1):
        ranks = np.append(
            (kmers.labelled * multiplier) & ~_POSITION_BITS | positions, _TAKEN
        )
        selected_positions = []
        for _ in range(kmers_per_sketch):
            min_ranks = np.minimum.reduceat(ranks, kmers.bounds[:-1])
            selected_positions.append(
                np.minimum(min_ranks & _POSITION_BITS, len(positions))
            )
            ranks[selected_positions[-1]] = _TAKEN
        sketch = np.full(len(result), multiplier)
        for kmer_idx in np.sort(selected_positions, axis=0):
            sketch = hash64(sketch ^ hashes_with_sentinel[kmer_idx])
        result[:, sketch_idx] = sketch
    return result.view(np.int64)


def has_seed_coverage(is_shared: np.ndarray, similarity: SimilarityConfig) -> bool:
    """Return whether the fraction of words covered by shared k-mers meets the threshold."""
    coverage = np.convolve(is_shared, np.ones(similarity.kmer_words))
    return np.count_nonzero(coverage) + SLACK >= similarity.threshold * len(coverage)


def has_alignment(
    first: Sequence[int], second: Sequence[int], min_matches: int
) -> bool:
    """Return whether the two sequences have an alignment with at least `min_matches` matches.

    Such an alignment skips at most `len - min_matches` items of each sequence, which confines it to
    a diagonal band. The band is computed in column strips using bit-parallel LCS, with one integer
    per strip row (Crochemore et al., 2001). A carry out of a row's last strip adds one match.
    """
    if min_matches > min(len(first), len(second)):
        return False
    carries = [0] * len(second)
    for start in range(0, len(first), _STRIP_COLUMNS):
        strip = first[start : start + _STRIP_COLUMNS]
        position_masks: dict[int, int] = {}
        for column, item in enumerate(strip):
            position_masks[item] = position_masks.get(item, 0) | 1 << column
        width = len(strip)
        unmatched = full_mask = (1 << width) - 1
        row_start = start - (len(first) - min_matches)
        row_end = start + width + (len(second) - min_matches)
        for row in range(max(row_start, 0), min(row_end, len(second))):
            match_bits = unmatched & position_masks.get(second[row], 0)
            total = unmatched + match_bits + carries[row]
            carries[row] = total >> width
            unmatched = (total | unmatched - match_bits) & full_mask
    return sum(carries) >= min_matches


def count_shared_kmers(kmers: Kmers) -> Iterator[np.ndarray]:
    """For each text except the last, yield counts of labelled k-mers shared with each later text.

    Frequent k-mers are stored in bitsets and compared 64 at a time. Those in fewer than 1 in 64
    texts are looked up individually, so the bitsets use no more memory than the k-mers themselves.
    """
    n_texts = len(kmers.bounds) - 1
    text_idx = parent_indices(kmers.bounds)
    _, kmer_ids, doc_freq = np.unique(
        kmers.labelled, return_inverse=True, return_counts=True
    )
    is_frequent = doc_freq > max(n_texts // 64, 1)
    frequent_mask = is_frequent[kmer_ids]
    rare_mask = ((doc_freq > 1) & ~is_frequent)[kmer_ids]
    word_idx, bit_idx = np.divmod(np.cumsum(is_frequent)[kmer_ids[frequent_mask]], 64)
    bitsets = np.zeros((is_frequent.sum() // 64 + 1, n_texts), np.uint64)
    np.add.at(
        bitsets,
        (word_idx, text_idx[frequent_mask]),
        np.uint64(1) << bit_idx.astype(np.uint64),
    )
    rare_ids = kmer_ids[rare_mask]
    rare_text_idx = text_idx[rare_mask]
    rare_offsets = np.searchsorted(rare_text_idx, np.arange(n_texts))
    last_seen_in = np.full(len(doc_freq), -1)
    for i in range(n_texts - 1):
        shared_counts = np.bitwise_count(bitsets[:, i + 1 :] & bitsets[:, [i]]).sum(
            axis=0, dtype=np.int64
        )
        start, end = rare_offsets[i : i + 2]
        if start < end:
            last_seen_in[rare_ids[start:end]] = i
            matching_text_idx = rare_text_idx[end:][last_seen_in[rare_ids[end:]] == i]
            shared_counts += np.bincount(matching_text_idx, minlength=n_texts)[i + 1 :]
        yield shared_counts


def merge_classes(
    texts: pa.Array, classes: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Merge the classes of all similar pairs in a task-sized block, keeping the smallest label.

    A pair is aligned only if the texts are still in different classes, share enough words
    regardless of order, and both have enough seed coverage.
    """
    words = extract_word_kmers(texts, 1)
    kmers = extract_word_kmers(texts, similarity.kmer_words).labelled_by_text()
    lengths = np.diff(words.bounds)
    classes = classes.copy()

    def is_near_duplicate(left: int, right: int, min_matches: int) -> bool:
        pairs = (kmers[left], kmers[right]), (kmers[right], kmers[left])
        if not all(
            has_seed_coverage(np.isin(*pair, assume_unique=True), similarity)
            for pair in pairs
        ):
            return False
        return has_alignment(
            *(words.plain[words.of_text(idx)].tolist() for idx in (left, right)),
            min_matches
        )

    for i, shared_counts in enumerate(count_shared_kmers(words)):
        in_other_class = classes[i + 1 :] != classes[i]
        if not in_other_class.any():
            break
        required_matches = np.ceil(
            similarity.match_share * (lengths + lengths[i]) - SLACK
        ).astype(int)
        for j in (
            i
            + 1
            + np.flatnonzero(
                in_other_class & (shared_counts >= required_matches[i + 1 :])
            )
        ):
            min_label, max_label = sorted((classes[i], classes[j]))
            if min_label != max_label and is_near_duplicate(
                i, j, int(required_matches[j])
            ):
                classes[classes == max_label] = min_label
    return classes
