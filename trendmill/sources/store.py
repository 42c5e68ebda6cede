"""The price store's tables and quarantined rows."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from trendmill.schemas import (
    AVERAGES,
    BAR_KEY,
    CONSTITUENT_KEY,
    CONSTITUENTS,
    LEDGER_KEY,
    LOAD_LEDGER,
    LINEAGE_TYPES,
    QUARANTINE_LEDGER,
    SIGNAL_KEY,
    SIGNALS,
    STORED_PRICES,
)
from trendmill.sources.folders import VersionLog
from trendmill.sources.tables import read_parquet
from trendmill.sources.versioned import Table


class PriceStore:
    """A collection of tables under one root location.

    `prices` and `constituents` supply existing data as the initial contents. The price table is
    partitioned by month and bucketed by symbol, so a job on a few days or symbols reads and
    rewrites only the affected partitions. If `buckets` is None, an existing table keeps its bucket
    count and a new one estimates it from its first input.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prices: DataFrame | None = None,
        constituents: DataFrame | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.location = location
        self.prices = Table(
            spark,
            self.path("daily_price"),
            STORED_PRICES,
            BAR_KEY,
            prices,
            optional=("trend", *AVERAGES, *LINEAGE_TYPES),
            monthly=True,
            buckets=buckets,
        )
        self.constituents = Table(
            spark,
            self.path("constituents"),
            CONSTITUENTS,
            CONSTITUENT_KEY,
            constituents,
        )
        self.signals = Table(
            spark, self.path("signals"), SIGNALS, SIGNAL_KEY, monthly=True, buckets=1
        )
        self.load_ledger = Table(
            spark, self.path("load_ledger"), LOAD_LEDGER, ["load_id"]
        )
        self.quarantine_ledger = Table(
            spark, self.path("quarantine_ledger"), QUARANTINE_LEDGER, LEDGER_KEY
        )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "PriceStore":
        """Open an existing store. Raise ValueError if `location` has no price table."""
        store = cls(spark, location)
        if not store.prices.exists():
            raise ValueError(f"there is no price table in {location}")
        return store

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def create(self, replace: bool = False) -> None:
        """Create the price and constituent tables, truncating existing ones if `replace` is set."""
        for table in (self.prices, self.constituents):
            if replace or not table.exists():
                table.clear()

    def quarantine(self, source: str, rejected_df: DataFrame) -> DataFrame:
        """Write a run's rejected rows to the quarantine for `source` and return them as stored."""
        version = self._quarantines(source).add(rejected_df.write.format("parquet"))
        return read_parquet(self.spark, version.path, rejected_df.schema)

    def quarantined(self, source: str, all_runs: bool = False) -> DataFrame:
        """Read the quarantined rows for `source` from the latest run, or from all runs."""
        versions = islice(
            self._quarantines(source).newest_first(), None if all_runs else 1
        )
        paths = [version.path for version in versions]
        if not paths:
            raise LookupError(f"no run has screened {source} in {self.location}")
        return self.spark.read.parquet(*paths)

    def _quarantines(self, source: str) -> VersionLog:
        return VersionLog(self.spark, self.path(f"quarantine/{source}"))
