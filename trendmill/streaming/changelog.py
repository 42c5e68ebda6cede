"""Change log tables that streaming jobs update incrementally."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from trendmill.operators.keyed import first_row_per_key
from trendmill.schemas import BIGINT, schema_of
from trendmill.sources.folders import Folder, Version, VersionLog
from trendmill.sources.tables import conform_to_schema, empty_table

# Compact every COMPACTION_INTERVAL batches, but only once changes make up COMPACTION_RATIO of the
# table's size. This keeps the cost of compaction proportional to the volume of changes.
COMPACTION_INTERVAL = 50
COMPACTION_RATIO = 0.1

_METADATA_SCHEMA = schema_of(batch_no=BIGINT, is_deleted=BooleanType())

Resolver = Callable[[DataFrame], DataFrame]


def last_batch_wins(key: Sequence[str]) -> Resolver:
    """Return a resolver that deduplicates by key, keeping the row from the latest batch."""
    return lambda df: first_row_per_key(df, key, [F.desc("batch_no")])


class ChangeLog:
    """A merge-on-read table stored as one atomically committed Parquet folder per micro-batch.

    Each batch has one row per key, and rows with `is_deleted` set are tombstones. `resolve`
    deduplicates keys across batches; without it, the table is append-only. Periodic compaction
    writes a full snapshot, sorted by `cluster_by`, so readers can skip earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        resolve: Resolver | None = None,
        cluster_by: Sequence[str] = (),
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self._spark = spark
        self._versions = VersionLog(spark, location)
        self._schema = schema_of(*schema, *_METADATA_SCHEMA)
        self._resolve = resolve
        self._cluster_by = cluster_by
        self._compact_every = compact_every

    def append(self, changes_df: DataFrame, batch_no: int) -> DataFrame:
        """Write a batch's changes, unless an earlier attempt did, and return them as stored."""
        latest = self._versions.latest()
        if latest and latest.tag == _batch_tag(batch_no):
            return self._read([latest])
        if latest and batch_no % self._compact_every == 0:
            self._compact_if_due()
        writer = self._writer(changes_df.withColumn("batch_no", F.lit(batch_no)))
        return self._read(
            [self._versions.add(writer, _batch_tag(batch_no), is_partial=True)]
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._current(self._versions.current()).drop(*_METADATA_SCHEMA.names)

    def entries(self) -> DataFrame:
        """Read the raw log entries, including their `batch_no`."""
        return self._read(self._versions.current())

    def earlier_entries(self, batch_no: int, keys_df: DataFrame) -> DataFrame:
        """Read entries from earlier batches within the min/max range of `keys_df`'s only column.

        IDs and dates increase over time and compacted data is sorted, so Parquet predicate pushdown
        skips most of the log. Callers must still join the result to the exact keys they need.
        """
        versions = [
            v for v in self._versions.current() if v.tag != _batch_tag(batch_no)
        ]
        df = self._read(versions)
        if not versions:
            return df
        (column,) = keys_df.schema
        bounds = keys_df.agg(
            *(agg(column.name).cast("string") for agg in (F.min, F.max))
        ).first()
        lower_bound, upper_bound = (
            F.lit(bound).cast(column.dataType) for bound in bounds
        )
        return df.filter(F.col(column.name).between(lower_bound, upper_bound))

    def _current(self, versions: list[Version]) -> DataFrame:
        df = self._read(versions)
        if self._resolve and len(versions) > 1:
            df = conform_to_schema(
                self._resolve(df), self._schema, _METADATA_SCHEMA.names
            )
        return df.filter("is_deleted IS NOT TRUE")

    def _compact_if_due(self) -> None:
        versions = self._versions.current()
        sizes = {
            version: Folder(self._spark, version.path).byte_count()
            for version in versions
        }
        delta_bytes = sum(size for version, size in sizes.items() if version.is_partial)
        if delta_bytes < COMPACTION_RATIO * sum(sizes.values()):
            return
        df = self._current(versions)
        if self._cluster_by:
            df = df.orderBy(*self._cluster_by)
        self._versions.add(self._writer(df))

    def _read(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(v.path for v in versions)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return conform_to_schema(df, self._schema, _METADATA_SCHEMA.names).write.format(
            "parquet"
        )


def _batch_tag(batch_no: int) -> str:
    return f"batch{batch_no}"
