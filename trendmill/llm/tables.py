"""Read the corpus tables.

`documents` has doc_id, text, lang, source and n_chars. `labels` has doc_id and quality, `benchmark`
has item_id and text, `pages` has page_id, url and html, and `conversations` has conv_id, turn, role
and text. Each table may have additional columns.
"""

from pyspark.sql import DataFrame, SparkSession

from trendmill.sources.tables import table_path

CORPUS_TABLES = ("documents", "labels", "benchmark", "pages", "conversations")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from `<data_dir>/<table_name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, table_name))
