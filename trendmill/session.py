"""Spark session setup and shared scratch storage for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Performance tuning only; these settings don't affect results.
SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single merge generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # 1 MB of shuffle data holds about 70,000 closes; use smaller partitions to avoid idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.ui.explainMode": "simple",
}

# Table paths to delete when the innermost `temporary_tables` block exits.
_temp_table_paths: ContextVar[list[str]] = ContextVar("temporary_tables")


def build_session(app_name: str = "trendmill") -> SparkSession:
    """Get or create the CLI session. Master, memory and partitions come from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    directory = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if directory:
        return directory
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendmill-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize like `checkpoint_reliably`, but as Parquet to allow pruning and pushdown."""
    return _materialize_to_parquet(_temp_table_paths.get([]), rows)


def new_table_path(spark: SparkSession) -> str:
    """Return a unique table path, cleaned up by the enclosing `temporary_tables` block, if any."""
    path = new_scratch_path(spark, "table")
    _temp_table_paths.get([]).append(path)
    return path


def _materialize_to_parquet(made: list[str], rows: DataFrame) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    made.append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the paths that `written` and `new_table_path` registered in this block.

    Yields a variant of `written` for the block's result, whose output is scoped to the outer block.
    """
    materialize_result = partial(_materialize_to_parquet, _temp_table_paths.get([]))
    token = _temp_table_paths.set(temp_paths := [])
    try:
        yield materialize_result
    finally:
        _temp_table_paths.reset(token)
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), temp_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame until the block exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
