"""Fill-in-the-middle (FIM) transformation for autoregressive models (Bavarian et al., 2022).

Each text is split into prefix, middle and suffix at two unit boundaries, and the middle is moved
to the end. All sampling is derived from a hash of the document ID, so task retries are
deterministic. The UDF only computes split points; Spark expressions assemble the output. No
shuffle is required.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.llm.arrays import struct_array
from trendmill.llm.frames import map_shards, sanitize_text, with_struct_fields
from trendmill.llm.unit_marks import UNITS, UnitIndex, pack_uint64_words
from trendmill.llm.words import text_bytes

# Output formats: unchanged, prefix-suffix-middle, and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling rates, split unit and sentinel tokens for the FIM transformation.

    `percent` of the texts are transformed, and `spm_percent` of those use the SPM format. `unit`
    is 'character', 'line' or 'token' (a run of ASCII letters or any other single code point).
    Change `seed` to get different split points, for example in each epoch.
    """

    percent: int = 90
    spm_percent: int = 20
    unit: str = "token"
    seed: int = 1
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percentages must be from 0 to 100")
        if self.unit not in UNITS:
            raise ValueError(
                f"unknown unit {self.unit!r}: choose one of {', '.join(UNITS)}"
            )
        pairs = list(product(self.marks, repeat=2))
        is_nested = sum(a in b for a, b in pairs) > len(self.marks)
        has_overlap = any(a.endswith(b[:n]) for a, b in pairs for n in range(1, len(b)))
        if is_nested or has_overlap:
            raise ValueError(
                "marks that contain or overlap each other could not be found again"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def with_infilling(
    docs: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add `n_units`, `form`, `prefix_chars`, `middle_chars` and the transformed `output`.

    Lengths are in code points, and null in the plain format. Null and empty texts stay plain, with
    an empty output. Texts that contain a sentinel also stay plain, since they could not be
    restored. Split points can fall anywhere in the text; equal ones give an empty middle. A null
    `doc_id` is hashed as an empty string, and duplicate rows get identical results.
    """
    text = sanitize_text("text")
    hash_key = F.concat_ws(
        "", F.lit(f"{infilling.seed}:"), F.col("doc_id").cast("string")
    )
    split_hash_a, split_hash_b, fim_hash, spm_hash = (
        F.conv(F.substring(F.sha2(hash_key, 256), 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(4)
    )
    is_plain = (text == "") | (fim_hash % 100 >= infilling.percent)
    for sentinel in infilling.marks:
        is_plain |= text.contains(sentinel)
    is_spm = spm_hash % 100 < infilling.spm_percent
    form = F.when(is_plain, PLAIN).when(is_spm, SPM).otherwise(PSM)

    def find_splits(texts: pa.Array, *hashes: pa.Array) -> pa.Array:
        return _compute_splits(
            texts, np.array([h.to_numpy() for h in hashes]), infilling.unit
        )

    schema = "n_units long, prefix_chars long, middle_chars long"
    splits_df = with_struct_fields(
        docs, map_shards(find_splits, schema, "text", split_hash_a, split_hash_b)
    )
    length_cols = "prefix_chars", "middle_chars"
    return (
        splits_df.withColumn("form", form)
        .withColumn("output", _rearrange_text(text, infilling))
        .withColumns(
            {name: F.when(F.col("form") != PLAIN, F.col(name)) for name in length_cols}
        )
    )


def restore_text(
    output: Column | str,
    form: Column | str,
    infilling: InfillingConfig = InfillingConfig(),
) -> Column:
    """Reconstruct the original text from an output in the given format."""
    context = F.substring_index(output, infilling.middle_mark, 1)
    middle = F.substring_index(output, infilling.middle_mark, -1)

    def split_context(
        first_sentinel: str, second_sentinel: str
    ) -> tuple[Column, Column]:
        first = F.substr(
            F.substring_index(context, second_sentinel, 1),
            F.lit(len(first_sentinel) + 1),
        )
        return first, F.substring_index(context, second_sentinel, -1)

    psm_prefix, psm_suffix = split_context(infilling.prefix_mark, infilling.suffix_mark)
    spm_suffix, spm_prefix = split_context(infilling.suffix_mark, infilling.prefix_mark)
    return F.coalesce(
        F.when(
            F.equal_null(form, F.lit(PSM)), F.concat(psm_prefix, middle, psm_suffix)
        ),
        F.when(
            F.equal_null(form, F.lit(SPM)), F.concat(spm_prefix, middle, spm_suffix)
        ),
        output,
    )


def _compute_splits(texts: pa.Array, hashes: np.ndarray, unit: str) -> pa.Array:
    """Return each text's unit count and its sampled prefix and middle lengths in code points."""
    data, offsets = text_bytes(texts)
    words = pack_uint64_words(data)
    unit_index = UnitIndex(words, offsets, unit)
    char_index = UnitIndex(words, offsets, "character")
    unit_offsets = unit_index.rank(offsets)
    n_units = np.diff(unit_offsets)
    split_offsets = unit_index.select(
        unit_offsets[:-1] + np.sort(hashes % (n_units + 1), axis=0)
    )
    prefix_len, middle_len = np.diff(
        char_index.rank(np.vstack([offsets[:-1], split_offsets])), axis=0
    )
    return struct_array(
        n_units=n_units, prefix_chars=prefix_len, middle_chars=middle_len
    )


def _rearrange_text(text: Column, infilling: InfillingConfig) -> Column:
    prefix_len = F.col("prefix_chars")
    middle_len = F.col("middle_chars")
    prefix = F.lit(infilling.prefix_mark), F.left(text, prefix_len)
    suffix = F.lit(infilling.suffix_mark), F.substr(text, prefix_len + middle_len + 1)
    middle = F.lit(infilling.middle_mark), F.substr(text, prefix_len + 1, middle_len)
    return (
        F.when(F.col("form") == PSM, F.concat(*prefix, *suffix, *middle))
        .when(F.col("form") == SPM, F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
