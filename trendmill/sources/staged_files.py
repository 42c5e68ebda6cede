"""Read and write the CSV staging files for backfill batches."""

from pyspark.sql import DataFrame, SparkSession

from trendmill.schemas import STAGED_BARS

# Use RFC 4180 quoting and preserve whitespace so that staged values round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Values may contain line breaks, so files are not splittable and each must fit in one task.
ROWS_PER_FILE = 1_000_000


def write_staged_files(staged_df: DataFrame, folder: str) -> None:
    """Write staged rows to a new folder as evenly sized CSV files."""
    rebalanced_df = staged_df.select(*STAGED_BARS.names).hint("rebalance")
    rebalanced_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        folder
    )


def read_staged_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Read all batches in the folders, failing on a mismatched header or a malformed record."""
    # Use a null marker that never occurs, so quoted empty fields stay empty and unquoted are null.
    return (
        spark.read.schema(STAGED_BARS)
        .options(
            **_CSV_OPTIONS,
            nullValue="\0",
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        .csv(list(folders))
    )
