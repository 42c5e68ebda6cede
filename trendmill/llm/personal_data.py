"""Finds and redacts personal data and secrets.

For each kind, a regular expression proposes spans, a validator confirms them, and the words around
a span raise or lower its score. All patterns take time linear in the text. Nothing is shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.llm import checksums
from trendmill.llm.frames import map_shards, temp_column_name, with_text

MIN_SCORE = 0.5

# Context window size on each side of a span, and the score adjustments for cue words found in it.
CONTEXT_CHARS = 40
CUE_BONUS = 0.35
NEGATIVE_CUE_PENALTY = 0.2

# Context words that suggest a placeholder or non-personal number.
NEGATIVE_CUES = frozenset(
    "checksum commit dummy example fake invoice isbn order sample serial sku test version".split()
)

_WORD_PATTERN = regex.compile(r"\p{L}+")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Recognizer(NamedTuple):
    """One kind of personal data. Its `score` is that of a confirmed span without context words.

    `hint` is an RE2 pattern that every text with a match contains. It is tried on whole shards,
    which spares most texts the full pattern. `cues` are words that speak for the kind.
    """

    kind: str
    pattern: str
    hint: str
    confirms: Callable[[str], bool]
    score: float
    cues: str

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Yield a scored span for each leftmost non-overlapping match that passes validation."""
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                start, end = match.span()
                before = text[max(start - CONTEXT_CHARS, 0) : start]
                after = text[end : end + CONTEXT_CHARS]
                context = set(_WORD_PATTERN.findall(f"{before} {after}".lower()))
                bonus = CUE_BONUS * (not context.isdisjoint(self.cues.split()))
                penalty = NEGATIVE_CUE_PENALTY * (not context.isdisjoint(NEGATIVE_CUES))
                yield self.kind, start, end, round(
                    min(self.score + bonus, 1) - penalty, 2
                )


# High-confidence recognizers that reach MIN_SCORE regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        confirms=bool,
        score=0.9,
        cues="contact correo courriel email mail mailto",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"\.[0-9]+\.[0-9]",
        confirms=checksums.is_ipv4_address,
        score=0.7,
        cues="address client host ip login server",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint=r"[0-9]([ -]?[0-9]){13}",
        confirms=checksums.is_card_number,
        score=0.75,
        cues="amex card carte credit cvv kreditkarte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        confirms=checksums.is_phone_number,
        score=0.75,
        cues="call fax mobile phone tel telefon teléfono téléphone",
    ),
)

# Recognizers with a base score below MIN_SCORE only report matches that have a cue word nearby.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?(?![A-Z]{3})[A-Z0-9]{1,3})?\b",
        hint="[A-Z]{2}[0-9]{2}",
        confirms=checksums.is_iban,
        score=0.85,
        cues="account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        hint="[0-9]{9}",
        confirms=checksums.is_routing_number,
        score=0.25,
        cues="aba routing transit",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        hint="[0-9]{3}[ .-][0-9]{4}",
        confirms=checksums.is_phone_number,
        score=0.4,
        cues="call cell fax mobile phone tel",
    ),
    Recognizer(
        "us_ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="-[0-9]{2}-[0-9]{4}",
        confirms=checksums.is_social_security_number,
        score=0.4,
        cues="security social ssn taxpayer",
    ),
    Recognizer(
        "ca_sin",
        r"\b[0-9]{3}([ -]?)[0-9]{3}\1[0-9]{3}\b",
        hint="[0-9]{3}[ -]?[0-9]{3}",
        confirms=checksums.passes_luhn,
        score=0.25,
        cues="assurance insurance sin",
    ),
    Recognizer(
        "fr_nir",
        r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        hint="[0-9]( ?[0-9]){14}",
        confirms=checksums.is_french_insurance_number,
        score=0.45,
        cues="insee nir sociale sécurité vitale",
    ),
    Recognizer(
        "es_dni",
        r"\b[0-9]{8}-?[A-Z]\b",
        hint="[0-9]{8}",
        confirms=checksums.is_spanish_identity_number,
        score=0.55,
        cues="dni documento identidad nif",
    ),
    Recognizer(
        "tw_id",
        r"(?<![A-Za-z0-9])[A-Z][1289][0-9]{8}(?![A-Za-z0-9])",
        hint="[A-Z][0-9]{9}",
        confirms=checksums.is_taiwanese_identity_number,
        score=0.55,
        cues="id identity 身分證 身分證字號",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        hint=":[0-9A-Fa-f]*:",
        confirms=checksums.is_ipv6_address,
        score=0.6,
        cues="address client host ip ipv server",
    ),
    Recognizer(
        "access_key",
        r"\b(?:A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}|sk[-_][A-Za-z0-9_-]{20,200})\b",
        hint="A[KS]IA|gh[opsu]_|sk[-_]",
        confirms=bool,
        score=0.65,
        cues="access api key secret token",
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
        hint="[0-9][A-Za-z0-9+/_-]{9}|[A-Za-z0-9+/_-]{9}[0-9]",
        confirms=checksums.looks_random,
        score=0.3,
        cues="apikey authorization bearer key passwd password secret token",
    ),
)


def with_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `personal_data` column with the spans of `text` that score at least `min_score`.

    Each span has a `kind`, `start` and exclusive `end` code point offsets, and a `score`. Spans are
    sorted by start, then by recognizer order, and spans of different kinds may overlap. Matches
    that fail validation are discarded entirely. Null and empty texts have no spans.
    """

    def scan_shard(texts: pa.Array) -> pa.Array:
        results = [[] for _ in range(len(texts))]
        for recognizer in recognizers:
            for row_idx in np.flatnonzero(
                pc.match_substring_regex(texts, recognizer.hint)
            ):
                spans = recognizer.spans(texts[row_idx].as_py())
                results[row_idx] += [span for span in spans if span[-1] >= min_score]
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in results], _SPANS_TYPE
        )

    schema = "array<struct<kind: string, start: long, end: long, score: double>>"
    return docs.withColumn("personal_data", map_shards(scan_shard, schema, "text"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace each `personal_data` span in `text` with a `<KIND>` placeholder, preserving nulls.

    Overlapping spans are merged into one placeholder that uses the first span's kind.
    """

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, offset = [], 0
        for span in spans:
            if span["start"] >= offset:
                parts += [text[offset : span["start"]], f"<{span['kind'].upper()}>"]
            offset = max(offset, span["end"])
        return "".join([*parts, text[offset:]])

    def redact_shard(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    has_spans = F.size("personal_data") > 0
    temp_col = temp_column_name()
    pii_text = F.when(has_spans, F.col("text"))
    df = docs.withColumn(
        temp_col, map_shards(redact_shard, "string", pii_text, "personal_data")
    )
    redacted_text = F.when(has_spans, F.col(temp_col)).otherwise(F.col("text"))
    return with_text(df, redacted_text, changed=has_spans).drop(temp_col)
