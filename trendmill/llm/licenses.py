"""Detect license statements using an ordered list of signature rules.

A signature is a regular expression over tokenized text, evaluated only on texts that contain its
keyword. Overlapping detections are resolved by containment and priority, so that "cc by nc sa" is
not also reported as "cc by". Signatures are defined in license_signatures.txt. No shuffle is needed.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trendmill.llm.arrays import lengths_to_offsets, struct_array
from trendmill.llm.frames import map_shards, with_struct_fields
from trendmill.llm.words import ALPHANUMERIC, split_words

# Macros available in signature patterns.
_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(?:version |ver |v ?)?",
    "UNDER": "under (?:the terms of )?(?:the |an? )?",
    "LATER": "or (?:at your option )?(?:any )?later",
    "GPL": "(?:general public licen[cs]e|gpl)",
    "FSF": "(?:as published by the free software foundation )?(?:either )?",
    "CREATIVE": "creative commons (?:licen[cs]e )?",
}
_DETECTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "signature": pa.int32(),
            "priority": pa.int32(),
            "first_word": pa.int64(),
            "end_word": pa.int64(),
            "suppressed": pa.bool_(),
        }
    )
)


class Signature(NamedTuple):
    """A regex over lowercase words joined by single spaces. Every match must contain the keyword.

    The priority (at most 100) is also the percent confidence that a match is a license statement.
    """

    label: str
    priority: int
    keyword: str
    pattern: str


class _Detection(NamedTuple):
    label: str
    signature: int
    priority: int
    first_word: int
    end_word: int


def parse_signatures(lines: Iterable[str]) -> list[Signature]:
    """Parse `label priority keyword pattern` lines, skipping blank lines and comments."""
    signatures = []
    for line in map(str.strip, lines):
        if line and not line.startswith("#"):
            label, priority, keyword, pattern = line.split(maxsplit=3)
            expanded = re.sub(
                "|".join(_PATTERN_MACROS),
                lambda match: _PATTERN_MACROS[match[0]],
                pattern,
            )
            signatures.append(Signature(label, int(priority), keyword, expanded))
    return signatures


def load_builtin_signatures() -> list[Signature]:
    signatures_file = resources.files("trendmill.llm") / "license_signatures.txt"
    return parse_signatures(signatures_file.read_text(encoding="utf-8").splitlines())


def with_licenses(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Detect licenses and add the `n_words`, `detections`, `licenses` and `score` columns.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Each
    detection has a `label`, a `signature` index, a `priority`, a `first_word`, an exclusive
    `end_word` and a `suppressed` flag. It is suppressed if it is contained in a longer detection,
    or overlaps an unsuppressed one that ranks higher (by priority, then signature order).

    `licenses` lists the sorted distinct labels of the unsuppressed detections, and `score` is their
    highest confidence, from 0 to 1. Null and empty texts have no detections.
    """
    ids_by_keyword = defaultdict(list)
    for signature_id, signature in enumerate(signatures):
        ids_by_keyword[signature.keyword].append(signature_id)
    keywords = pa.array(ids_by_keyword.keys(), pa.large_binary())
    signature_groups = list(ids_by_keyword.values())
    patterns = [
        re.compile(f" (?:{signature.pattern})(?= )") for signature in signatures
    ]

    def match_signatures(
        words: pa.Array, signature_ids: set[int]
    ) -> Iterator[_Detection]:
        word_strings = words.cast(pa.large_string())
        text = f" {' '.join(word_strings.to_numpy(zero_copy_only=False))} "
        space_offsets = lengths_to_offsets(pc.utf8_length(word_strings).to_numpy() + 1)
        for signature_id in signature_ids:
            signature = signatures[signature_id]
            for match in patterns[signature_id].finditer(text):
                first, end = np.searchsorted(space_offsets, match.span()).tolist()
                yield _Detection(
                    signature.label, signature_id, signature.priority, first, end
                )

    def scan_shard(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        keyword_ids = (
            pc.index_in(words.vocabulary, keywords).fill_null(-1).to_numpy()[words.ids]
        )
        hit_positions = np.flatnonzero(keyword_ids >= 0)
        rows = np.searchsorted(words.bounds, hit_positions, side="right") - 1
        candidates_by_row = defaultdict(set)
        for row, keyword_id in set(
            zip(rows.tolist(), keyword_ids[hit_positions].tolist())
        ):
            candidates_by_row[row].update(signature_groups[keyword_id])
        detections = [[] for _ in range(len(texts))]
        for row, signature_ids in candidates_by_row.items():
            word_ids = words.ids[words.bounds[row] : words.bounds[row + 1]]
            detections[row] = _resolve_detections(
                match_signatures(words.vocabulary.take(word_ids), signature_ids)
            )
        detections_array = pa.array(detections, _DETECTIONS_TYPE)
        return struct_array(n_words=np.diff(words.bounds), detections=detections_array)

    schema = (
        f"n_words long, detections {from_arrow_type(_DETECTIONS_TYPE).simpleString()}"
    )
    scanned_df = with_struct_fields(docs, map_shards(scan_shard, schema, "text"))
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scanned_df.withColumns(
        {
            "licenses": F.array_sort(F.array_distinct(unsuppressed["label"])),
            "score": F.zeroifnull(F.array_max(unsuppressed["priority"])) / 100,
        }
    )


def _resolve_detections(detections: Iterable[_Detection]) -> list[tuple]:
    """Resolve overlaps and return all detections in text order, each with a `suppressed` flag."""

    def rank_key(detection: _Detection) -> tuple[int, int]:
        return -detection.priority, detection.signature

    sorted_detections = sorted(
        detections, key=lambda d: (d.first_word, -d.end_word, rank_key(d))
    )
    outermost, max_end = [], 0
    for detection in sorted_detections:
        if detection.end_word > max_end:
            outermost.append(detection)
            max_end = detection.end_word
    unsuppressed, covered_words = set(), set()
    for detection in sorted(outermost, key=rank_key):
        if covered_words.isdisjoint(
            word_range := range(detection.first_word, detection.end_word)
        ):
            unsuppressed.add(detection)
            covered_words.update(word_range)
    return [
        (*detection, detection not in unsuppressed) for detection in sorted_detections
    ]
