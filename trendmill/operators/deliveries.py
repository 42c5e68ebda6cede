"""Deduplicate, version and profile the typed bar feed, which can deliver a bar more than once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.functions.series import cumulative_frame, unbounded_frame
from trendmill.operators.keyed import first_row_per_key
from trendmill.operators.skew import (
    HOT_KEY_ROWS,
    find_hot_keys,
    with_salt_counts,
    with_range_partition_id,
)
from trendmill.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from trendmill.session import checkpoint_reliably

DELIVERY_ORDER = ("loaded_at", "update_id")

# HyperLogLog sketches use 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14

# A symbol is a heavy hitter if it accounts for at least 1/N of the feed's rows.
HEAVY_HITTER_ONE_IN = 1_000


def has_key() -> Column:
    """Return whether both `stock_code` and `trade_date` are non-null."""
    return F.col("stock_code").isNotNull() & F.col("trade_date").isNotNull()


def get_keyless_deliveries(updates: DataFrame) -> DataFrame:
    """Return deliveries with a null key column, with the rejection `reason`."""
    reason = F.when(F.col("stock_code").isNull(), "missing_code").otherwise(
        "missing_date"
    )
    return updates.filter(~has_key()).withColumn("reason", reason)


def get_latest_deliveries(updates: DataFrame) -> DataFrame:
    """Return the most recently loaded delivery of each bar."""
    return first_row_per_key(
        updates.filter(has_key()), BAR_KEY, [F.desc(name) for name in DELIVERY_ORDER]
    )


def get_first_deliveries(updates: DataFrame) -> DataFrame:
    """Return the earliest delivery of each bar, with its count of distinct `deliveries`."""
    first_delivery = F.min(F.struct(*DELIVERY_ORDER, *BAR_VALUE_COLUMNS)).alias("first")
    return (
        updates.filter(has_key())
        .distinct()
        .groupBy(*BAR_KEY)
        .agg(first_delivery, F.count("*").alias("deliveries"))
        .select(*BAR_KEY, "first.*", "deliveries")
        .drop("loaded_at")
    )


def build_revision_history(
    updates: DataFrame, hot_key_threshold: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of each bar. Consecutive identical deliveries form one version.

    Bars with over `hot_key_threshold` deliveries are range-partitioned and versioned in parallel.
    """
    deliveries = updates.filter(has_key()).select(
        *BAR_KEY, *DELIVERY_ORDER, F.struct(*BAR_VALUE_COLUMNS).alias("bar")
    )
    hot_keys = checkpoint_reliably(
        find_hot_keys(deliveries, BAR_KEY, hot_key_threshold)
    )
    if hot_keys.isEmpty():
        versions = _runs(deliveries, BAR_KEY)
    else:
        annotated = with_salt_counts(deliveries, BAR_KEY, hot_keys)
        hot_slices = with_range_partition_id(
            annotated.filter("_parts > 1").distinct(), [*BAR_KEY, *DELIVERY_ORDER]
        )
        versions = _runs(annotated.filter("_parts = 1"), BAR_KEY).unionByName(
            _merge_runs_across_slices(_runs(hot_slices, (*BAR_KEY, "_slice")))
        )
    return versions.select(
        *BAR_KEY,
        F.col("version_no").cast("int"),
        "bar.*",
        "deliveries",
        "valid_from",
        "valid_to",
    )


def _runs(deliveries: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
    """Collapse consecutive identical deliveries into numbered runs per partition, in one sort."""
    window = Window.partitionBy(*partition_cols).orderBy(*DELIVERY_ORDER)
    run_starts = (
        deliveries.withColumns(
            {
                "_position": F.dense_rank().over(window).cast("bigint"),
                "_unchanged": F.col("bar").eqNullSafe(F.lag("bar").over(window)),
            }
        )
        .withColumn("_end", F.max("_position").over(unbounded_frame(window)) + 1)
        .filter(~F.col("_unchanged"))
    )
    next_start = F.coalesce(F.lead("_position").over(window), "_end")
    return run_starts.select(
        *partition_cols,
        F.row_number().over(window).alias("version_no"),
        "bar",
        (next_start - F.col("_position")).alias("deliveries"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(window).alias("valid_to"),
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Renumber runs across slices, merging those that span a slice boundary."""
    window = Window.partitionBy(*BAR_KEY).orderBy("_slice")
    continues_run = F.col("_first").eqNullSafe(F.lag("_last").over(window))
    slice_offsets = (
        runs.groupBy(*BAR_KEY, "_slice")
        .agg(
            F.min_by("bar", "version_no").alias("_first"),
            F.max_by("bar", "version_no").alias("_last"),
            F.min("valid_from").alias("_start"),
            F.count("*").alias("_runs"),
        )
        .withColumn("_new_versions", F.col("_runs") - continues_run.cast("int"))
        .select(
            *BAR_KEY,
            "_slice",
            (
                F.sum("_new_versions").over(cumulative_frame(window)) - F.col("_runs")
            ).alias("_offset"),
            F.lead("_start").over(window).alias("_next_start"),
        )
    )
    return (
        runs.join(slice_offsets, [*BAR_KEY, "_slice"])
        .groupBy(
            *BAR_KEY,
            (F.col("version_no") + F.col("_offset")).alias("version_no"),
            "bar",
        )
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "_next_start"), "_slice").alias("valid_to"),
        )
    )


def estimate_distinct_counts(updates: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars per load date, per month and overall.

    The feed is scanned once into daily HyperLogLog sketches, which are merged for longer periods.
    """
    daily_sketches = (
        updates.filter(has_key())
        .groupBy(F.col("loaded_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("stock_code"), SKETCH_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), SKETCH_BITS).alias("bars"),
        )
    )
    time_spans = F.array(
        F.col("day").cast("string"), F.date_format("day", "yyyy-MM"), F.lit("all")
    )
    return (
        daily_sketches.withColumn("time_span", F.explode(time_spans))
        .groupBy("time_span")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbol_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("bar_estimate"),
        )
    )


def find_heavy_hitters(
    updates: DataFrame, one_in_n: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return the symbols that account for at least 1/`one_in_n` of the feed's rows.

    Partial aggregation runs before the shuffle, so exact counts cost no more than a sketch would.
    """
    counts = (
        updates.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(F.count("*").alias("row_estimate"))
    )
    total = counts.select(F.sum("row_estimate")).scalar()
    return counts.withColumn("total_rows", total).filter(
        F.col("row_estimate") * one_in_n >= F.col("total_rows")
    )
