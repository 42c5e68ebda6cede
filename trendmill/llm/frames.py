"""Spark helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.operators.skew import find_hot_keys_from_counts
from trendmill.session import get_shuffle_partitions

# Bytes of text a task processes at a time, to bound memory use. A longer text is never split.
SHARD_BYTES = 2 << 20

# Join keys (chunks, sketches or texts) with more rows than this are salted across several tasks.
HOT_GROUP_ROWS = 256


def shard_slices(texts: pa.Array, shard_bytes: int = SHARD_BYTES) -> Iterator[slice]:
    """Slice non-null texts into shards of about `shard_bytes` bytes, keeping each text whole."""
    shard_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // shard_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(shard_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8 and replace nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_shards(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to shards of sanitized text and the same rows of `extra_cols`."""

    def map_batch(*columns: pa.Array) -> pa.Array:
        shards = shard_slices(columns[0], shard_bytes)
        return pa.concat_arrays(
            [func(*(values[shard] for values in columns)) for shard in shards]
        )

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on its result.
    return F.arrow_udf(map_batch, result_type).asNondeterministic()(
        sanitize_text(text), *extra_cols
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of the struct as a top-level column."""
    temp_col = temp_column_name()
    struct_df = rows.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join rows to their group aggregates, salting hot keys to mitigate skew.

    The `count` column of `groups` identifies a bounded number of hot keys. Their rows are spread
    across all partitions by a hash of `spread_by`, and only their aggregates are replicated.
    """
    hot_keys = find_hot_keys_from_counts(groups, [key], HOT_GROUP_ROWS).collect()
    is_hot = F.expr(
        f"xxhash64({key}) IN ({', '.join(str(row[0]) for row in hot_keys) or 'NULL'})"
    )
    n_salts = F.when(is_hot, get_shuffle_partitions(rows.sparkSession)).otherwise(1)
    salted_df = rows.withColumn("salt", F.pmod(F.hash(spread_by), n_salts))
    replicated_df = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"]).drop("salt")


def partition_into_blocks(
    rows: DataFrame, size: Column, block_size: int
) -> list[DataFrame]:
    """Hash-partition distinct rows into as few blocks as needed to meet the size limit.

    No block exceeds `block_size` by more than its largest row, so each is safe to broadcast.
    """
    n_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64(*rows.columns), F.lit(n_blocks))
        sizes_df = rows.groupBy(block_id).agg((F.sum(size) - F.max(size)).alias("size"))
        max_size = sizes_df.agg(F.max("size")).first()[0] or 0
        if max_size <= block_size:
            return [rows.filter(block_id == i) for i in range(n_blocks)]
        n_blocks = n_blocks * max_size // block_size + 1


def iter_broadcast_values(broadcasts: Sequence[Broadcast]) -> Iterator:
    """Yield the value of each broadcast variable.

    If there are several, each is evicted after use, so a worker keeps one in memory at a time and
    reloads it from local disk on the next access.
    """
    for broadcast in broadcasts:
        yield broadcast.value
        if len(broadcasts) > 1:
            vars(broadcast).pop("_value", None)


def with_text(docs: DataFrame, text: Column, changed: Column) -> DataFrame:
    """Replace `text`, and recompute `n_chars` for changed rows if that column exists."""
    updated_df = docs.withColumn("text", text)
    for field in docs.schema:
        if field.name.lower() == "n_chars":
            length = F.when(changed, F.length("text").cast(field.dataType))
            updated_df = updated_df.withColumn(
                field.name, length.otherwise(F.col(field.name))
            )
    return updated_df
