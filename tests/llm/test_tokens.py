"""Tests for token counts against a naive Viterbi search and an independent unigram tokenizer."""

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tests.llm.support import EDGE_CASE_TEXTS, collect_column_by_id, documents
from trendmill.llm.tables import read_corpus_table
from trendmill.llm.tokens import DEFAULT_MODEL, read_piece_scores, with_token_counts


def viterbi(text, scores):
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        starts = [start for start in range(end) if text[start:end] in scores]
        best.append(
            max((best[n][0] + scores[text[n:end]], best[n][1] + 1) for n in starts)
        )
    return best[-1]


def test_selects_optimal_segmentation_over_greedy(spark):
    scores = {
        "▁": -1,
        "a": -5,
        "b": -5,
        "c": -5,
        "d": -5,
        "abc": -2,
        "ab": -2,
        "cd": -2,
        "▁▁": -1,
    }
    result_df = with_token_counts(
        documents(spark, ["abcd", "abc", " ab", "é", "", None]), scores
    )
    assert collect_column_by_id(result_df, "n_tokens") == [3, 2, 2, 3, 0, 0]
    assert collect_column_by_id(result_df, "log_probability") == [-5, -3, -3, -31, 0, 0]


def test_scores_with_shared_prefixes_match_per_text_viterbi(spark):
    rng = random.Random(1)
    pieces = [
        *"abc ",
        *("".join(rng.choices("abc ", k=rng.randint(2, 6))) for _ in range(60)),
    ]
    scores = {piece: -rng.uniform(1, 9) for piece in pieces}
    texts = ["".join(rng.choices("abc ", k=rng.randint(1, 40))) for _ in range(300)]
    rows = (
        with_token_counts(documents(spark, texts), scores).orderBy("doc_id").collect()
    )
    for row in rows:
        assert (row.log_probability, row.n_tokens) == pytest.approx(
            viterbi(" " + row.text, scores)
        )


def test_counts_match_unigram_tokenizer_and_approximate_sentencepiece(
    spark, sample_dir
):
    texts = collect_column_by_id(
        read_corpus_table(spark, sample_dir, "documents"), "text"
    )[:200]
    texts += [
        *EDGE_CASE_TEXTS[2:],
        "a" * 300_000,
        "def f(x):\n        return x ▁ 12345",
    ]
    scores = read_piece_scores()
    counts = collect_column_by_id(
        with_token_counts(documents(spark, texts), scores), "n_tokens"
    )

    fallback = [(f"<0x{byte:02X}>", min(scores.values())) for byte in range(256)]
    unigram = Tokenizer(
        Unigram([("<unk>", 0), *fallback, *scores.items()], 0, byte_fallback=True)
    )
    assert counts == [
        len(unigram.encode(f" {text}".replace(" ", "▁"))) for text in texts
    ]

    model_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    sentencepiece_ids = sentencepiece.SentencePieceProcessor(
        model_file=model_file
    ).encode(texts)
    assert sum(counts) == pytest.approx(sum(map(len, sentencepiece_ids)), rel=0.05)
