"""Vectorized word tokenization of Arrow text arrays, without creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from trendmill.llm.arrays import lengths_to_offsets


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a `bytes.translate` table that maps separators to spaces and optionally lowercases."""
    uppercase = string.ascii_uppercase if lower_case else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


# Translation tables for `split_words`. Only ASCII characters act as separators or are lowercased.
CASE_SENSITIVE = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
ALPHANUMERIC = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum()),
    lower_case=True,
)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order. Text k spans words `bounds[k]` to `bounds[k + 1]`.

    `ids` index into the `vocabulary` of distinct words. `starts` and `ends` are byte offsets into
    the buffer returned by `text_bytes`.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts, and their offsets."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_slices(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split `data` at `offsets` and dictionary-encode the slices. Return (indices, dictionary)."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Split non-null texts into words using CASE_SENSITIVE, LOWER_CASE or ALPHANUMERIC."""
    raw, text_offsets = text_bytes(texts)
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    in_word = data != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    ids, vocabulary = dictionary_encode_slices(
        data[in_word], lengths_to_offsets(ends - starts)
    )
    return TokenizedTexts(
        ids, vocabulary, np.searchsorted(starts, text_offsets), starts, ends
    )


def stable_hashes(byte_strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string, deterministic across tasks."""
    values = byte_strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def word_frequencies(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word id and count of each distinct (text, word) pair."""
    vocab_size = max(len(words.vocabulary), 1)
    key_offsets = np.repeat(
        np.arange(len(words.bounds) - 1) * vocab_size, np.diff(words.bounds)
    )
    pair_keys, counts = np.unique(key_offsets + words.ids, return_counts=True)
    return *np.divmod(pair_keys, vocab_size), counts
