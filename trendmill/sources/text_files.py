"""UTF-8 text and JSON Lines output. Every run writes a new version under its location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.sources.folders import VersionLog

SIGNAL_JSON_SCHEMA = (
    "StockCode string, BuyDate string, SignalDate string, Close double, MA20 double, "
    "PreviousTrend string, CurrentTrend string, Trend string, ToleranceDays int, buy_or_sell string"
)


def write_lines(
    df: DataFrame,
    text_column: str,
    location: str,
    order: Sequence[str] = (),
    folders: Sequence[str] = (),
) -> str:
    """Write `text_column` as text, partitioned by the `folders` columns, and return the path.

    Lines are sorted by `order` within each file. Each Spark partition writes one file per folder.
    """
    if order:
        df = df.sortWithinPartitions(*folders, *order)
    writer = df.select(text_column, *folders).write.format("text").partitionBy(*folders)
    return VersionLog(df.sparkSession, location).add(writer).path


def read_signal_json(spark: SparkSession, path: str) -> DataFrame:
    """Read exported signals, returning each line's `detector`, `json_text` and parsed fields."""
    return (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .select(
            F.regexp_extract("_metadata.file_path", r"detector=(\w+)/[^/]*$", 1).alias(
                "detector"
            ),
            F.col("value").alias("json_text"),
            F.from_json("value", SIGNAL_JSON_SCHEMA, {"mode": "FAILFAST"}).alias(
                "fields"
            ),
        )
        .select("detector", "json_text", "fields.*")
    )
