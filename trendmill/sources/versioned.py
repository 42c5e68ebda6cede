"""Versioned Parquet tables with unique keys and atomic commits."""

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cache
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmill.arguments import validate_code
from trendmill.operators.keyed import filter_by_symbol, key_checked, null_key_checked
from trendmill.schemas import schema_of
from trendmill.session import get_shuffle_partitions
from trendmill.sizing import estimate_bar_count, estimate_task_count
from trendmill.sources.catalog import define_table, estimate_bucket_count, save_bucketed
from trendmill.sources.folders import Folder, ManifestLog, new_version_folder_name
from trendmill.sources.tables import conform_to_schema, empty_table

# Target row count for a task that processes whole symbols and writes their monthly partitions.
TASK_ROWS = 600_000


class Partition(NamedTuple):
    """A month (yyyyMM) and symbol bucket, with the version folder that stores its data."""

    month: int
    bucket: int
    version_folder: str

    @property
    def month_folder(self) -> str:
        return f"{self.version_folder}/month={self.month}"

    @property
    def folder(self) -> str:
        return f"{self.month_folder}/bucket={self.bucket}"


@dataclass(frozen=True)
class Manifest:
    """A table version: its active partitions (`parts`) and the folders it made `obsolete`.

    `folder` contains the data written by this version, and `summaries` hold one row per symbol.
    `fresh` lists the derived data that is up to date with this version. `settings` carry over until
    a writer overrides them, and `tag` identifies the latest tagged run. Version 0 is the table
    before any write, and `buckets` is 0 until a bucket count is chosen.
    """

    number: int = 0
    folder: str = ""
    parts: list[Partition] = field(default_factory=list)
    summaries: list[Partition] = field(default_factory=list)
    obsolete: list[str] = field(default_factory=list)
    row_count: int = 0
    buckets: int = 0
    fresh: list[str] = field(default_factory=list)
    settings: dict = field(default_factory=dict)
    tag: str = ""

    @property
    def written(self) -> list[Partition]:
        return [part for part in self.parts if part.version_folder == self.folder]


class VersionMetadata(NamedTuple):
    """Metadata committed with a version; see Manifest.

    `summarise` takes the Publication and returns the summaries for all selected buckets. If it is
    omitted, the previous summaries are retained.
    """

    fresh: Collection[str] = ()
    settings: Mapping = {}
    summarise: Callable[["Publication"], DataFrame] | None = None


class Publication(NamedTuple):
    """The result of a completed write, including its observed metrics (`tallies`)."""

    read_back: Callable[[], DataFrame]
    tallies: dict[str, int]

    @property
    def rows(self) -> DataFrame:
        """The rows as stored. Files are listed lazily, on first access."""
        return self.read_back()


def month_key(day: Column | str) -> Column:
    return F.year(day) * 100 + F.month(day)


def _observe_metrics(
    rows: DataFrame, tallies: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    defaults = {
        "row_count": F.count("*"),
        "places": F.collect_set(F.array("month", "bucket")),
    }
    observation = Observation()
    exprs = {**defaults, **tallies}
    return (
        rows.observe(observation, *(col.alias(name) for name, col in exprs.items())),
        observation,
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table whose readers always see the latest committed version.

    Until the first version is published, reads return `initial` or an empty DataFrame, so existing
    data can be used without copying it. Writers may omit the `optional` columns.

    A `monthly` table is keyed by symbol and date, partitioned by month and hash-bucketed by symbol.
    `buckets` sets the bucket count from the next full overwrite; None keeps the current count.
    Methods that return a Table select a subset of partitions, which can be read and published
    independently.
    """

    spark: SparkSession
    location: str
    schema: StructType
    key: Sequence[str]
    initial: DataFrame | None = None
    optional: Collection[str] = ()
    monthly: bool = False
    buckets: int | None = None
    only_buckets: Collection[int] | None = None
    only_places: Collection[tuple[int, int]] | None = None

    def manifest(self, number: int | None = None) -> Manifest:
        """Return the manifest of the given version, defaulting to the latest."""
        manifests = ManifestLog(self.spark, self.location)
        number = manifests.count() if number is None else number
        if number == 0:
            return Manifest()
        content = manifests.read(number)
        for name in ("parts", "summaries"):
            content[name] = [Partition(*part) for part in content.get(name, [])]
        return Manifest(**content)

    def exists(self) -> bool:
        return self.initial is not None or self.manifest().number > 0

    def _place(self, buckets: int) -> dict[str, Column]:
        if not self.monthly:
            return {"month": F.lit(0), "bucket": F.lit(0)}
        return {
            "month": month_key(self.key[1]),
            "bucket": F.pmod(F.hash(self.key[0]), buckets or 1),
        }

    def holding(self, symbols: DataFrame | str | None) -> "Table":
        """Select the buckets for a DataFrame of symbols or one code. None applies no filter."""
        if symbols is None:
            return self
        if isinstance(symbols, str):
            symbols = self.spark.sql(
                f"SELECT ? AS {self.key[0]}", [validate_code(symbols)]
            )
        buckets_df = symbols.select(
            self._place(self.manifest().buckets)["bucket"]
        ).distinct()
        return replace(
            self, only_buckets={bucket for (bucket,) in buckets_df.collect()}
        )

    def covering(self, rows: DataFrame) -> "Table":
        """Select the partitions that the given rows belong to."""
        partitions_df = rows.select(
            *self._place(self.manifest().buckets).values()
        ).distinct()
        return replace(self, only_places=set(map(tuple, partitions_df.collect())))

    def changed_since(self, version: int) -> "Table":
        """Select the partitions written after the given version."""
        changed_parts = set(self.manifest().parts) - set(self.manifest(version).parts)
        return replace(
            self, only_places={(part.month, part.bucket) for part in changed_parts}
        )

    def within(self, rows: DataFrame) -> DataFrame:
        """Filter `rows` to the partitions selected by `covering`."""
        buckets = self.manifest().buckets or 1
        month, bucket = self._place(buckets).values()
        partition_ids = ", ".join(
            str(part[0] * buckets + part[1]) for part in self.only_places
        )
        keyed_df = rows.withColumn("_place", month.cast("long") * buckets + bucket)
        return keyed_df.filter(f"_place IN ({partition_ids or 'NULL'})").drop("_place")

    def tasks_to_fill(self, rows: DataFrame) -> int | None:
        """Estimate `tasks` for a full overwrite, or return None if the input size is unknown."""
        row_count = estimate_bar_count(rows)
        buckets = self.buckets or self.manifest().buckets or estimate_bucket_count(rows)
        return None if row_count is None else self._tasks(row_count, buckets)

    def tasks_to_rewrite(self, least_rows: int) -> int:
        """Estimate `tasks` to rewrite the selected partitions with at least `least_rows` rows."""
        manifest = self.manifest()
        estimated_rows = (
            manifest.row_count * len(self._own(manifest)) // len(manifest.parts)
        )
        # Scale up, since only the tasks for the selected buckets receive rows.
        fraction = len(self.only_buckets or range(manifest.buckets)) / manifest.buckets
        return self._tasks(
            ceil(max(estimated_rows, least_rows) / fraction), manifest.buckets
        )

    def _tasks(self, row_count: int, buckets: int) -> int:
        """Round the task count up to a multiple of `buckets`, so each task writes to one bucket."""
        return (
            ceil(estimate_task_count(self.spark, row_count, TASK_ROWS) / buckets)
            * buckets
        )

    def _held(self, parts: list[Partition]) -> list[Partition]:
        bucket_ids = self.only_buckets
        return [
            part for part in parts if bucket_ids is None or part.bucket in bucket_ids
        ]

    def _own(self, manifest: Manifest) -> list[Partition]:
        scope = self.only_places
        return [
            part
            for part in self._held(manifest.parts)
            if scope is None or part[:2] in scope
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        manifest = self.manifest(version)
        if manifest.number == 0 and self.initial is not None:
            return conform_to_schema(self.initial, self.schema, self.optional)
        parts = self._own(manifest)
        if parts and parts == manifest.written:
            return self._scan([manifest.folder], self.schema)
        counts = Counter(part.month_folder for part in parts)
        month_folders = [
            folder for folder, count in counts.items() if count == manifest.buckets
        ]
        bucket_folders = [
            p.folder for p in parts if counts[p.month_folder] < manifest.buckets
        ]
        return self._scan(month_folders + bucket_folders, self.schema)

    def read_symbol(self, code: str | None) -> DataFrame:
        """Read one symbol's rows, scanning only its bucket, or all rows if `code` is None."""
        return filter_by_symbol(self.holding(code).read(), code)

    def read_summaries(self, schema: StructType) -> DataFrame:
        """Read the per-symbol summaries of the latest version."""
        return self._scan(
            [part.folder for part in self._held(self.manifest().summaries)], schema
        )

    def publish(
        self,
        rows: DataFrame,
        upkeep: VersionMetadata = VersionMetadata(),
        tag: str = "",
        notes: Sequence[str] = (),
        tallies: Mapping[str, Column] | None = None,
        is_upserted: bool = False,
        tasks: int | None = None,
    ) -> Publication:
        """Atomically overwrite the table, or its selected partitions, with `rows`.

        A null or duplicate key, or a value that doesn't fit its column, fails the write and leaves
        the table unchanged. `notes` are extra columns visible only in the returned rows.
        `is_upserted` skips the duplicate key check, since `upsert` guarantees unique keys. Rows
        already partitioned by symbol into `tasks` partitions are written without a shuffle.
        """
        previous, tallies = self.manifest(), tallies or {}
        replaced = self._own(previous)
        retained = sorted(set(previous.parts) - set(replaced))
        is_partial = previous.parts and (self.only_buckets, self.only_places) != (
            None,
            None,
        )
        configured_buckets = (
            previous.buckets if is_partial else self.buckets or previous.buckets
        )
        buckets = (
            (configured_buckets or estimate_bucket_count(rows)) if self.monthly else 1
        )

        schema = schema_of(*self.schema, *(rows.schema[name] for name in notes))
        validate_keys = null_key_checked if is_upserted else key_checked
        rows = validate_keys(conform_to_schema(rows, schema, self.optional), self.key)
        folder = new_version_folder_name(previous.number + 1)
        metrics = self._write(rows, folder, buckets, tallies, tasks)
        written = sorted(
            Partition(*partition_key, folder) for partition_key in metrics["places"]
        )
        if not {part[:2] for part in retained}.isdisjoint(part[:2] for part in written):
            raise ValueError(
                "some rows belong to parts that the table was not narrowed to"
            )
        result = Publication(
            cache(lambda: self._scan([folder], schema)),
            {name: metrics[name] for name in tallies},
        )

        summaries = previous.summaries
        if upkeep.summarise:
            added = self._write_summaries(
                upkeep.summarise(result), f"summaries/{folder}", buckets
            )
            replaced = replaced + self._held(summaries)
            summaries = sorted({*summaries, *added} - set(replaced))
        retained_row_count = previous.row_count - self.read().count() if retained else 0
        manifest = Manifest(
            number=previous.number + 1,
            folder=folder,
            parts=retained + written,
            summaries=summaries,
            obsolete=[part.folder for part in replaced],
            row_count=retained_row_count + metrics["row_count"],
            buckets=buckets if written else configured_buckets,
            fresh=sorted(upkeep.fresh),
            settings={**previous.settings, **upkeep.settings},
            tag=tag or previous.tag,
        )
        ManifestLog(self.spark, self.location).add(manifest.number, asdict(manifest))
        if count := self._names().count():
            self._define(self._names().read(count)["name"])
        return result

    def clear(self) -> None:
        """Publish an empty version."""
        self.publish(empty_table(self.spark, self.schema))

    def attach(self, name: str) -> DataFrame:
        """Register the table in the catalog and return it. Later writes refresh the catalog entry.

        SQL queries get partition pruning when filtering on `month` and bucket pruning when
        filtering on a symbol. Windows and joins by symbol need no shuffle.
        """
        if not self.monthly or self.manifest().number == 0:
            raise ValueError(f"no monthly table has been written to {self.location}")
        self._define(name)
        self._names().add(self._names().count() + 1, {"name": name})
        return self.spark.table(name)

    def _names(self) -> ManifestLog:
        return ManifestLog(self.spark, f"{self.location}/_catalog")

    def _define(self, name: str) -> None:
        manifest = self.manifest()
        location = Folder(self.spark, self.location).address()
        folders = {part[:2]: f"{location}/{part.folder}" for part in manifest.parts}
        buckets = manifest.buckets or 1
        catalog_path = f"{location}/_catalog"
        define_table(
            self.spark, name, self.schema, self.key, buckets, catalog_path, folders
        )

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        buckets: int,
        tallies: Mapping,
        tasks: int | None,
    ) -> dict:
        """Write rows to their partitions, sorted by key, and return the observed metrics.

        If the input is too large for the bucket count, partitions are split by symbol across tasks.
        """
        part_cols = self._place(buckets)
        path = Folder(self.spark, f"{self.location}/{folder}").address()
        rows = rows.withColumns(part_cols)
        if tasks:
            rows = rows.repartition(tasks, self.key[0])
        elif self.monthly:
            files_per_partition = (
                estimate_bucket_count(rows, at_least=1) // buckets or 1
            )
            file_index = F.pmod(F.xxhash64(self.key[0]), files_per_partition)
            rows = rows.repartition(
                get_shuffle_partitions(self.spark), *part_cols, file_index
            )
        rows, observation = _observe_metrics(rows, tallies)
        if self.monthly:
            save_bucketed(rows, path, self.key, buckets)
        else:
            rows.sortWithinPartitions(*part_cols, *self.key).write.partitionBy(
                *part_cols
            ).parquet(path)
        return observation.get

    def _write_summaries(
        self, rows: DataFrame, folder: str, buckets: int
    ) -> list[Partition]:
        part_cols = self._place(buckets) | {"month": F.lit(0)}
        rows, observation = _observe_metrics(
            rows.withColumns(part_cols).hint("rebalance", "bucket"), {}
        )
        rows.write.partitionBy(*part_cols).parquet(f"{self.location}/{folder}")
        return [
            Partition(*partition_key, folder)
            for partition_key in observation.get["places"]
        ]

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        paths = (f"{self.location}/{folder}" for folder in folders)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
