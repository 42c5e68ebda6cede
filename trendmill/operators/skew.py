"""Skew-resistant joins and running totals for tables dominated by a few keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.functions.series import before, cumulative_frame, unbounded_frame
from trendmill.session import checkpoint_reliably, get_shuffle_partitions

# A key with more rows than this is hot, and is split over several tasks.
HOT_KEY_ROWS = 10_000

# Bounds the broadcast list of hot keys. A key left off the list has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# Maximum salt buckets per shuffle partition. More would not distribute a key any more evenly.
_PARTS_PER_PARTITION = 16


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return up to MAX_HOT_KEYS hot keys as `_key_hash` and a salt bucket count, `_parts`.

    Hashing keeps the result small regardless of key width, and also covers null keys.
    """
    return _select_top_hot_keys(
        rows.groupBy(F.xxhash64(*key).alias("_key_hash")).count(), hot_rows
    )


def find_hot_keys_from_counts(
    key_counts: DataFrame, key: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Like `find_hot_keys`, but for input already aggregated to a `count` per key."""
    return _select_top_hot_keys(
        key_counts.select(F.xxhash64(*key).alias("_key_hash"), "count"), hot_rows
    )


def _select_top_hot_keys(key_counts: DataFrame, hot_rows: int) -> DataFrame:
    max_salt_count = _PARTS_PER_PARTITION * get_shuffle_partitions(
        key_counts.sparkSession
    )
    salt_count = F.least(F.ceil(F.col("count") / hot_rows), F.lit(max_salt_count))
    return (
        key_counts.filter(F.col("count") > hot_rows)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select("_key_hash", salt_count.alias("_parts"))
    )


def with_salt_counts(rows: DataFrame, key: Sequence[str], hot: DataFrame) -> DataFrame:
    """Add the salt bucket count `_parts` from a `find_hot_keys` result, defaulting to 1."""
    return (
        rows.withColumn("_key_hash", F.xxhash64(*key))
        .join(F.broadcast(hot), "_key_hash", "left")
        .withColumn("_parts", F.coalesce("_parts", F.lit(1)))
        .drop("_key_hash")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner or left equi-join between skewed `rows` and a `lookup` of any size.

    Hot keys are salted by `spread_by`, a high-cardinality column, and only their lookup rows are
    replicated. The salt is a deterministic hash, so a retried task gets the same rows.
    Pass a `find_hot_keys` result as `hot` to skip counting `rows` when it is expensive to compute.
    """
    if hot is None:
        hot = find_hot_keys(rows, key)
    salted = with_salt_counts(rows, key, hot).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), "_parts")
    )
    replicated = with_salt_counts(lookup, key, hot).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*key, "_salt"], how)
        .drop("_salt")
    )


def with_range_partition_id(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows on `order_by` and add the partition ID as `_slice`.

    Spark resamples range boundaries each time it plans a query, so the result is checkpointed to
    give every consumer the same partitioning.
    """
    partitioned = rows.repartitionByRange(*order_by)
    return checkpoint_reliably(partitioned.withColumn("_slice", F.spark_partition_id()))


def with_running_total(
    rows: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add the `running_total` and `group_total` of `value_col`. Group keys must be non-null.

    Scales to groups of any size: each range partition is summed by its own task, and only one
    subtotal per partition passes through a window over the whole group.
    """
    partitioned = with_range_partition_id(rows, [*group_by, *order_by])
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(
            *group_by,
            "_slice",
            F.zeroifnull(F.sum("_subtotal").over(before(group_window))).alias(
                "_offset"
            ),
            F.sum("_subtotal").over(unbounded_frame(group_window)).alias("group_total"),
        )
    )
    partition_window = cumulative_frame(
        Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    )
    return (
        partitioned.join(offsets, [*group_by, "_slice"])
        .withColumn(
            "running_total", F.col("_offset") + F.sum(value_col).over(partition_window)
        )
        .drop("_slice", "_offset")
    )


def forward_fill(
    rows: DataFrame, value_col: str, order_by: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Fill nulls in `value_col` with the previous non-null value. Group keys must be non-null.

    Scales to groups of any size: only one value per range partition enters the group-wide window.
    """
    partitioned = with_range_partition_id(rows, [*group_by, *order_by])
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    fill_values = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(
            F.max_by(
                value_col, F.when(F.isnotnull(value_col), F.struct(*order_by))
            ).alias("_last")
        )
        .select(
            *group_by,
            "_slice",
            F.last("_last", True).over(before(group_window)).alias("_inherited"),
        )
    )
    partition_window = cumulative_frame(
        Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    )
    return (
        partitioned.join(fill_values, [*group_by, "_slice"])
        .withColumn(
            value_col,
            F.coalesce(F.last(value_col, True).over(partition_window), "_inherited"),
        )
        .drop("_slice", "_inherited")
    )
