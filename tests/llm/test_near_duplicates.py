"""Tests for MinHash sketches, banded alignment and duplicate classes against brute force."""

import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_column_by_id,
    documents,
    generate_text,
    table,
    words,
)
from tests.support import collect_sorted_tuples
from trendmill.llm import near_duplicates, order_minhash
from trendmill.llm.near_duplicates import drop_near_duplicates, with_duplicate_classes
from trendmill.llm.order_minhash import (
    has_alignment,
    compute_order_sketches,
    count_shared_kmers,
    extract_word_kmers,
)
from trendmill.llm.tables import read_corpus_table


def lcs_length(first, second):
    row = [0] * (len(second) + 1)
    for item in first:
        prev_row, row = row, [0]
        for column, other in enumerate(second):
            row.append(
                prev_row[column] + 1
                if item == other
                else max(prev_row[column + 1], row[-1])
            )
    return row[-1]


def sparse_lcs_length(first, second):
    """Return the LCS length via the longest increasing subsequence of match positions.

    This is fast when few items match.
    """
    positions, tails = defaultdict(list), []
    for pos, item in reversed(list(enumerate(second))):
        positions[item].append(pos)
    for pos in (pos for item in first for pos in positions[item]):
        index = bisect_left(tails, pos)
        tails[index : index + 1] = [pos]
    return len(tails)


def labelled_kmers(own):
    occurrences, positions = Counter(), {}
    for pos in range(max(len(own) - 4, 1)):
        occurrences[kmer := tuple(own[pos : pos + 5])] += 1
        positions[hash((kmer, occurrences[kmer]))] = pos
    return positions


def aligned_pairs(texts):
    """Yield text pairs that share a k-mer and at least half their words.

    Each result holds both indices, the word counts, the LCS length and whether the pair is
    seeded, meaning that shared k-mers cover at least 80% of each text.
    """
    tokens = [text.encode().lower().split() for text in texts]
    kmers = list(map(labelled_kmers, tokens))
    word_counts = list(map(Counter, tokens))
    kmer_sets = list(map(set, kmers))
    for left, right in combinations(range(len(texts)), 2):
        sizes = len(tokens[left]), len(tokens[right])
        if 2 * min(sizes) < max(sizes) or kmer_sets[left].isdisjoint(kmer_sets[right]):
            continue
        if 2 * (word_counts[left] & word_counts[right]).total() >= max(sizes):
            shared = kmer_sets[left] & kmer_sets[right]
            coverage = (
                {kmers[side][k] + n for k in shared for n in range(5)}
                for side in (left, right)
            )
            seeded = all(
                5 * len(covered) >= 4 * size for covered, size in zip(coverage, sizes)
            )
            yield left, right, sizes, sparse_lcs_length(
                tokens[left], tokens[right]
            ), seeded


def brute_force_classes(texts):
    """Return the duplicate class ID of each text by comparing all pairs."""
    classes = list(range(len(texts)))
    for left, right, sizes, matches, seeded in aligned_pairs(texts):
        if seeded and 9 * matches >= 4 * sum(sizes):
            low, high = sorted((classes[left], classes[right]))
            classes = [low if label == high else label for label in classes]
    return classes


def edited(rng, original, n_edits):
    changed = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(changed))
        changed[pos : pos + rng.randint(0, 1)] = words(rng.random(), rng.randint(0, 1))
    return changed


@pytest.mark.parametrize("strip", [1, 5, 1024])
def test_banded_alignment_matches_full_lcs(monkeypatch, strip):
    monkeypatch.setattr(order_minhash, "_STRIP_COLUMNS", strip)
    rng = random.Random(strip)
    for _ in range(300):
        first = rng.choices("abc", k=rng.randint(9, 40))
        second = (
            edited(rng, first[rng.randint(0, 4) :], 4)
            if rng.random() < 0.7
            else first[::-1]
        )
        expected = lcs_length(first, second)
        assert sparse_lcs_length(first, second) == expected
        assert has_alignment(first, second, expected) and not has_alignment(
            first, second, expected + 1
        )


def test_sketch_collision_rate_matches_theory_and_depends_on_order_and_repeats():
    text = words("base", 184)
    pairs = [
        (text, [*text[:164], *words("tail", 20)]),
        (text, text[92:] + text[:92]),
        (text[:10] * 20, text[:10] * 2),
    ]
    kmers = extract_word_kmers(
        pa.array(" ".join(side) for pair in pairs for side in pair), 5
    )
    sketches = compute_order_sketches(kmers, 3000, 4)
    similar, reordered, repeated = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert similar == pytest.approx(0.8**4, abs=0.03)
    assert reordered < 0.15 and repeated < 0.01


@pytest.mark.parametrize("count", [1, 2, 63, 300])
def test_shared_kmer_counts_are_exact_for_frequent_and_rare_kmers(count):
    rng = random.Random(count)
    texts = [
        edited(rng, words("crowd", 90) * 2, 5) + words(n // 3, n % 12)
        for n in range(count)
    ]
    kmers = extract_word_kmers(pa.array([*map(" ".join, texts[1:]), ""]), 5)
    kmer_sets = [set(text_kmers.tolist()) for text_kmers in kmers.labelled_by_text()]
    actual = [shared for counts in count_shared_kmers(kmers) for shared in counts]
    assert actual == [len(left & right) for left, right in combinations(kmer_sets, 2)]


def test_similarity_threshold_is_exact_and_order_sensitive(spark):
    text = words("one", 104)
    other = words("other", 104)
    texts = [text, text[:84], other, other[:83], other[52:] + other[:52]]
    result_df = with_duplicate_classes(documents(spark, map(" ".join, texts)))
    assert collect_column_by_id(result_df, "class_id") == [0, 0, 2, 3, 4]


@pytest.mark.parametrize(("block_texts", "edits"), [(3, 5), (128, 5), (3, 18)])
def test_clusters_chains_and_boilerplate_match_brute_force_for_any_block_size(
    spark, block_texts, edits
):
    rng = random.Random(10)
    cluster = [
        edited(rng, words("crowd", 90), rng.randint(1, edits)) for _ in range(70)
    ]
    chain = [words("chain", 300)[start : start + 70] for start in range(0, 220, 6)]
    boilerplate = [
        words("footer", 50) + words(n, rng.randint(3, 25)) for n in range(50)
    ]
    texts = [" ".join(text) for text in cluster + chain + boilerplate + cluster[:9]]
    rng.shuffle(texts)
    result_df = with_duplicate_classes(documents(spark, texts), block_texts=block_texts)
    assert collect_column_by_id(result_df, "class_id") == brute_force_classes(texts)


def test_sample_corpus_matches_brute_force_with_high_recall(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    texts = collect_column_by_id(docs, "text")
    classes = collect_column_by_id(with_duplicate_classes(docs), "class_id")
    assert classes == brute_force_classes(texts)
    detected = [
        classes[left] == classes[right]
        for left, right, sizes, matches, _ in aligned_pairs(texts)
        if 0.9 * max(sizes) <= matches < max(sizes)
    ]
    assert sum(detected) >= 0.9 * len(detected) > 20


def test_drops_trimmed_duplicate_and_ignores_unrelated_original_text(spark):
    lines = [generate_text(i, 12) for i in range(40)]
    copy = [f"{line} edited" if i % 13 == 5 else line for i, line in enumerate(lines)]
    original_docs = documents(spark, map("\n".join, [lines, copy, copy]))
    docs = documents(
        spark, map("\n".join, [lines, copy[5::13], [generate_text("another text")]])
    )
    assert collect_sorted_tuples(
        drop_near_duplicates(docs, uncut=original_docs), "doc_id"
    ) == [(0,), (2,)]


def test_large_groups_scale_linearly_with_bounded_block_size(spark, monkeypatch):
    original_linked = near_duplicates._linked
    block_sizes = []

    def record_block_sizes(assignments, *args):
        block_sizes.extend(
            size
            for (size,) in assignments.groupBy("block")
            .count()
            .select("count")
            .collect()
        )
        return original_linked(assignments, *args)

    monkeypatch.setattr(near_duplicates, "_linked", record_block_sizes)
    near_copies = [f"{generate_text('near', 80)} {i}" for i in range(1500)]
    boilerplate = [
        f"{generate_text('footer', 60)} {generate_text(i, 20)}" for i in range(1500)
    ]
    docs = documents(spark, near_copies + ["an exact copy"] * 1500 + boilerplate)
    classes = collect_column_by_id(
        with_duplicate_classes(docs, block_texts=50), "class_id"
    )
    assert classes == [0] * 1500 + [1500] * 1500 + list(range(3000, 4500))
    assert max(block_sizes) < 100 and sum(block_sizes) < 3300


def test_deduplicates_copied_texts_repeated_ids_and_blank_texts(spark):
    text = generate_text("text")
    rows = [
        (1, None),
        (2, " "),
        (3, "A b"),
        (4, "a\nB"),
        (5, text),
        (5, text),
        (None, text),
    ]
    rows += [(6, "first"), (6, "second"), (7, "second")]
    docs = table(spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA)
    actual = collect_sorted_tuples(drop_near_duplicates(docs), "doc_id", "text")
    assert actual == [(1, None), (3, "A b"), (5, text), (6, "first"), (None, text)]
