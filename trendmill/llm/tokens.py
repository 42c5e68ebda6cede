"""Token counts under a unigram model, using Viterbi decoding over a trie of pre-tokens.

A unigram tokenizer picks the sequence of pieces with the highest total score. The forward score of
a prefix (the score of its best segmentation) does not depend on what follows. The distinct
pre-tokens of a shard are therefore arranged in a trie: each node's score is computed once for all
pre-tokens with that prefix, and a pre-token's terminal node stores its token count. No shuffle is
required.

Texts are split into pre-tokens only between two bytes that are never adjacent in any piece. No
token can span such a boundary, so counts exactly match the best segmentation of the whole text.
"""

import math
import os
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.llm.arrays import list_sums, parent_indices, run_start_mask, struct_array
from trendmill.llm.frames import map_shards, with_struct_fields
from trendmill.llm.words import dictionary_encode_slices, text_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's space marker, and its penalty for unknown text relative to the lowest piece score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

# Larger shards share more prefixes.
_SHARD_BYTES = 4 << 20

# Vectorized steps are not worth their overhead once this many pre-tokens or fewer remain.
_MIN_VECTORIZED_PRETOKENS = 16
_NO_PIECE, _ROOT = 0, 1

# A partially matched piece: the matcher state, and the forward score and token count at its start.
_PartialPiece = tuple[int, float, int]


class _PieceMatcher(NamedTuple):
    """A byte automaton that matches pieces. Edges are encoded as `state * 256 + byte` and sorted.

    `moves` duplicates each edge's target state and score in a dict for scalar lookups.
    """

    edges: np.ndarray
    targets: np.ndarray
    scores: np.ndarray
    neighbours: np.ndarray
    moves: dict[int, tuple[int, float]]

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each row of states by that row's byte."""
        is_active = states != _NO_PIECE
        edge_keys = (states * 256 + next_bytes[:, None])[is_active]
        edge_idx = np.minimum(
            np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
        )
        next_states = np.full_like(states, _NO_PIECE)
        next_states[is_active] = np.where(
            self.edges[edge_idx] == edge_keys, self.targets[edge_idx], _NO_PIECE
        )
        return next_states

    def walk(self, pieces: list[_PartialPiece], suffix: bytes) -> list[_PartialPiece]:
        """Advance the partial matches through the remaining bytes of a single pre-token."""
        for byte in suffix:
            best_score = -math.inf
            best_count = 0
            next_pieces = []
            for state, score, count in pieces:
                if transition := self.moves.get(state * 256 + byte):
                    next_pieces.append((transition[0], score, count))
                    if score + transition[1] > best_score:
                        best_score = score + transition[1]
                        best_count = count + 1
            pieces = [(_ROOT, best_score, best_count), *next_pieces]
        return pieces


def read_piece_scores(model_path: str | None = None) -> dict[str, float]:
    """Load each piece's log-probability from a SentencePiece model, by default in TOKENIZER_DIR.

    Unigram models store log-probabilities directly. BPE models only store integer ranks, which are
    converted using Zipf's law, so the resulting token counts only approximate the BPE tokenizer's.
    """
    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a model, or set TOKENIZER_DIR to a folder with {DEFAULT_MODEL}"
        )
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def with_token_counts(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Add `n_pretokens`, `n_tokens` and the `log_probability` of the best segmentation of `text`.

    As in SentencePiece, a space is prepended to each text, and out-of-vocabulary characters fall
    back to one token per byte. Texts are not normalised. Ties between segmentations are broken in
    favour of the shorter last piece. Null and empty texts produce zeros.
    """
    return with_struct_fields(
        docs, build_segmentation_column(docs.sparkSession, piece_scores)
    )


def build_segmentation_column(
    spark: SparkSession, piece_scores: Mapping[str, float]
) -> Column:
    """Build a struct column containing the fields added by `with_token_counts`."""
    matcher_broadcast = spark.sparkContext.broadcast(
        tuple(_build_matcher(piece_scores))
    )
    prefixed_text = F.concat(
        F.lit(" "), F.replace("text", F.lit(_SPACE_MARKER), F.lit(" "))
    )
    return map_shards(
        lambda texts: _count_shard_tokens(
            texts, _PieceMatcher(*matcher_broadcast.value)
        ),
        "n_pretokens long, n_tokens long, log_probability double",
        F.when(F.col("text") != "", prefixed_text),
        shard_bytes=_SHARD_BYTES,
    )


def _build_matcher(piece_scores: Mapping[str, float]) -> _PieceMatcher:
    unknown_score = min(piece_scores.values(), default=0.0) - _UNKNOWN_PENALTY
    pieces = {bytes([byte]): unknown_score for byte in range(256)} | {
        piece.replace(_SPACE_MARKER, " ").encode(): score
        for piece, score in piece_scores.items()
    }
    targets: dict[int, int] = {}
    terminal_states = []
    byte_adjacency = np.zeros((256, 256), bool)
    for piece in pieces:
        state = _ROOT
        for byte in piece:
            state = targets.setdefault(state * 256 + byte, len(targets) + 2)
        terminal_states.append(state)
        byte_adjacency[list(piece[:-1]), list(piece[1:])] = True
    scores = np.full(len(targets) + 2, -np.inf)
    scores[terminal_states] = list(pieces.values())
    transitions = {
        edge: (target, float(scores[target])) for edge, target in targets.items()
    }
    return _PieceMatcher(
        *np.array(sorted(targets.items())).T.copy(), scores, byte_adjacency, transitions
    )


def _count_shard_tokens(texts: pa.Array, matcher: _PieceMatcher) -> pa.Array:
    data, text_offsets = text_bytes(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~matcher.neighbours[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    ids, pretokens = dictionary_encode_slices(data, boundaries)
    counts, scores = _segment_pretokens(pretokens, matcher)
    offsets = np.searchsorted(boundaries, text_offsets)
    return struct_array(
        n_pretokens=np.diff(offsets),
        n_tokens=list_sums(counts[ids], offsets),
        log_probability=np.bincount(
            parent_indices(offsets), scores[ids], len(texts)
        ).astype(float),
    )


def _segment_pretokens(
    pretokens: pa.Array, matcher: _PieceMatcher
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each distinct pre-token's token count and score by traversing the trie breadth-first.

    Each level has one row per node. Column k holds the partial match that started k bytes earlier.
    """
    data, offsets = text_bytes(pretokens)
    final_counts = np.zeros(len(pretokens), np.int64)
    final_scores = np.zeros(len(pretokens))
    active_ids = pc.sort_indices(pretokens).to_numpy().astype(np.int64)
    nodes = np.zeros(len(active_ids), np.int64)
    positions = offsets[active_ids]
    states = np.full((1, 1), _ROOT)
    scores = np.zeros((1, 1))
    counts = np.zeros((1, 1), np.int32)
    while len(active_ids) > _MIN_VECTORIZED_PRETOKENS:
        edges = nodes * 256 + data[positions]
        is_new_node = run_start_mask(edges)
        nodes = np.cumsum(is_new_node) - 1
        parents, next_bytes = np.divmod(edges[is_new_node], 256)

        states = matcher.step(states[parents], next_bytes)
        width = np.flatnonzero(states.any(axis=0))[-1] + 1
        states = states[:, :width]
        scores = scores[parents, :width]
        counts = counts[parents, :width]
        candidate_scores = scores + matcher.scores[states]
        best_idx = np.arange(len(parents)), candidate_scores.argmax(axis=1)
        states = np.column_stack([np.full(len(parents), _ROOT), states])
        scores = np.column_stack([candidate_scores[best_idx], scores])
        counts = np.column_stack([counts[best_idx] + 1, counts])

        is_done = positions + 1 == offsets[active_ids + 1]
        final_counts[active_ids[is_done]] = counts[nodes[is_done], 0]
        final_scores[active_ids[is_done]] = scores[nodes[is_done], 0]
        active_ids = active_ids[~is_done]
        nodes = nodes[~is_done]
        positions = positions[~is_done] + 1
    for pretoken_id, node, start in zip(active_ids, nodes, positions):
        pieces = list(
            zip(states[node].tolist(), scores[node].tolist(), counts[node].tolist())
        )
        suffix = data[start : offsets[pretoken_id + 1]].tobytes()
        _, final_scores[pretoken_id], final_counts[pretoken_id] = matcher.walk(
            pieces, suffix
        )[0]
    return final_counts, final_scores
