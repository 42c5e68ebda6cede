"""Task count estimates based on input size.

Spark sizes tasks by compressed shuffle bytes. That underestimates the work when a few bytes of
closing prices expand into many wide rows, so those stages set an explicit task count.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from trendmill.session import get_shuffle_partitions

# Approximate size of one bar in Parquet.
BYTES_PER_BAR = 20

# Minimum number of bars that justifies a separate task on an idle core.
MIN_BARS_PER_TASK = 50_000

# Target bars per task when unpivoting to one row per moving average.
UNPIVOT_BARS_PER_TASK = 150_000

# Spark reports at least this value when an input's size is unknown.
_UNKNOWN_SIZE = 1 << 62


def get_input_sizes(df: DataFrame) -> list[int | None]:
    """Return the size in bytes of each leaf of the logical plan, or None where it is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return [size if size < _UNKNOWN_SIZE else None for size in sizes]


def estimate_bar_count(df: DataFrame) -> int | None:
    """Estimate the input bar count without a scan; return None if any input size is unknown."""
    sizes = get_input_sizes(df)
    return None if None in sizes else sum(sizes) // BYTES_PER_BAR


def estimate_task_count(spark: SparkSession, bar_count: int, bars_per_task: int) -> int:
    """Return a task count that limits tasks to about `bars_per_task` bars and keeps cores busy."""
    min_tasks = min(
        ceil(bar_count / MIN_BARS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return max(ceil(bar_count / bars_per_task), min_tasks, 1)


def estimate_unpivot_task_count(bars: DataFrame) -> int:
    """Estimate the task count for unpivoting bars to one row per moving average."""
    spark = bars.sparkSession
    bar_count = estimate_bar_count(bars)
    if bar_count is None:
        return get_shuffle_partitions(spark)
    return max(
        ceil(bar_count / UNPIVOT_BARS_PER_TASK),
        spark.sparkContext.defaultParallelism,
        2,
    )
