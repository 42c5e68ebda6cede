"""Type casting and validation of bars staged as raw strings."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.columns import with_columns_no_pushdown
from trendmill.functions.dates import parse_iso_date
from trendmill.functions.numbers import GROUPED_FORMAT, PLAIN_FORMAT
from trendmill.functions.text import is_storable_code, strip
from trendmill.operators.constraints import (
    Constraint,
    code_constraints,
    find_violations,
    with_rejection_reason,
)
from trendmill.operators.keyed import first_row_per_key
from trendmill.schemas import BAR_KEY, BAR_VALUE_COLUMNS, BIGINT, VALUE_TYPES

# Counts may contain thousands separators. An amount containing a comma fails to parse.
NUMBER_FORMATS = {
    name: GROUPED_FORMAT if dtype == BIGINT else PLAIN_FORMAT
    for name, dtype in VALUE_TYPES.items()
}


def _parse_key_columns() -> dict[str, Column]:
    return {
        "stock_code": strip("stock_code"),
        "trade_date": parse_iso_date("trade_date"),
    }


def _cast_staged_columns(staged: DataFrame) -> DataFrame:
    parsed_values = {
        name: NUMBER_FORMATS[name].read(name, VALUE_TYPES[name])
        for name in BAR_VALUE_COLUMNS
    }
    raw_values = F.struct("trade_date", "stock_code", *BAR_VALUE_COLUMNS)
    return with_columns_no_pushdown(
        staged.withColumn("cells", raw_values), _parse_key_columns() | parsed_values
    )


def _build_constraints() -> Sequence[Constraint]:
    return [
        Constraint("trade_date", "bad_date", F.col("trade_date").isNull()),
        *code_constraints(),
        *(
            Constraint(name, "overflow", number_format.overflows(f"cells.{name}", name))
            for name, number_format in NUMBER_FORMATS.items()
        ),
    ]


def validate_staged_rows(staged: DataFrame) -> DataFrame:
    """Cast rows to the price table's types and validate them, keeping the raw values in `cells`.

    `reason` is null for valid rows. An unparseable number becomes null without rejecting the row.
    """
    return with_rejection_reason(_cast_staged_columns(staged), _build_constraints())


def with_validation_errors(staged: DataFrame) -> DataFrame:
    """Return each row's parsed key and load error code, `fault`. Only invalid rows keep `cells`."""
    overflow_checks = (
        c.is_broken for c in _build_constraints() if c.violation == "overflow"
    )
    error_code = (
        F.when(F.isnull("trade_date"), "bad_date")
        .when(reduce(or_, overflow_checks), "overflow")
        .when(~is_storable_code("stock_code"), "bad_code")
    )
    validated = _cast_staged_columns(staged).select(
        "row_id", "batch_id", *BAR_KEY, "cells", error_code.alias("fault")
    )
    return validated.withColumn("cells", F.when(F.isnotnull("fault"), F.col("cells")))


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without removing duplicate keys."""
    return validated.filter(F.col("reason").isNull()).drop("reason", "cells")


def deduplicate_by_latest_batch(valid_rows: DataFrame) -> DataFrame:
    """Deduplicate by symbol and date, keeping the first row of the latest batch with that key."""
    return first_row_per_key(valid_rows, BAR_KEY, [F.desc("batch_id"), "row_id"])


def find_staged_violations(staged: DataFrame) -> DataFrame:
    """Return all violations of the price table's key and type constraints in the staged rows."""
    keys = staged.withColumns(_parse_key_columns()).filter(
        "stock_code <> '' AND trade_date IS NOT NULL"
    )
    return find_violations(
        _cast_staged_columns(staged), "row_id", _build_constraints(), keys, BAR_KEY
    )
