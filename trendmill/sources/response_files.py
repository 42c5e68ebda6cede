"""Responses stored one per file, with the body as the content and the metadata in the path.

    month-20240101/code-0050_load-7_rank-0_status-200_id-123.json

In the month and code, every byte other than an ASCII letter or digit is escaped as `~` plus two hex
digits, and long values are split across nested folders. A null status is encoded as `none`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.schemas import RAW_PAYLOAD
from trendmill.sources.whole_files import read_whole_files

_NUMERIC_FIELDS = dict(
    load="load_id", rank="endpoint_rank", status="http_status", id="response_id"
)
_TEXT_FIELDS = "request_date", "stock_code"
_PATH_TEMPLATE = (
    "month-%s/code-%s_" + "_".join(f"{label}-%s" for label in _NUMERIC_FIELDS) + ".json"
)
_FIELD_PATTERNS = (
    *["([A-Za-z0-9~/]*)"] * len(_TEXT_FIELDS),
    *["(-?[0-9]+|none)"] * len(_NUMERIC_FIELDS),
)
_PATH_PATTERN = "/" + _PATH_TEMPLATE.replace(".", r"\.") % _FIELD_PATTERNS + r"\z"

# File names are limited to about 255 bytes, and the numeric fields can take about 100 of them.
_MAX_NAME_LENGTH = 120


def build_response_path() -> Column:
    """Build a response's file path, relative to the response folder."""

    def escape_field(name: str) -> Column:
        text = F.replace(F.url_encode(name), F.lit("+"), F.lit("%20"))
        for char in "*-._":
            text = F.replace(text, F.lit(char), F.lit(f"%{ord(char):X}"))
        return F.regexp_replace(
            F.translate(text, "%", "~"), f"(.{{{_MAX_NAME_LENGTH}}})(?=.)", "$1/"
        )

    numbers = (
        F.ifnull(F.col(name).cast("string"), F.lit("none"))
        for name in _NUMERIC_FIELDS.values()
    )
    return F.format_string(_PATH_TEMPLATE, *map(escape_field, _TEXT_FIELDS), *numbers)


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read non-empty files as responses, adding `path` and `byte_count`.

    `fetched_at` is the file's modification time. `body` is null if it is not valid UTF-8.
    `is_stray` flags files whose path does not match the expected layout.
    """
    fields = (
        F.regexp_extract("path", _PATH_PATTERN, group + 1)
        for group in range(len(_FIELD_PATTERNS))
    )
    encoded = dict(zip([*_TEXT_FIELDS, *_NUMERIC_FIELDS.values()], fields))
    parsed_columns = {
        **{
            name: F.try_url_decode(F.translate(encoded[name], "~/", "%"))
            for name in _TEXT_FIELDS
        },
        **{
            name: encoded[name].try_cast(RAW_PAYLOAD[name].dataType)
            for name in _NUMERIC_FIELDS.values()
        },
        "fetched_at": F.col("modificationTime").cast("timestamp_ntz"),
        "body": F.try_validate_utf8(F.col("content").cast("string")),
        "byte_count": F.col("length"),
    }
    is_invalid_path = " OR ".join(
        f"{name} IS NULL" for name in encoded if name != "http_status"
    )
    files_df = read_whole_files(spark, folder)
    output_columns = (
        *RAW_PAYLOAD.names,
        "path",
        "byte_count",
        f"{is_invalid_path} AS is_stray",
    )
    return files_df.withColumns(parsed_columns).selectExpr(*output_columns)
