"""Table constraints expressed as column conditions, since Parquet does not enforce any."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType, StructType

from trendmill.functions.columns import make_struct, explode_structs
from trendmill.operators.skew import salted_join
from trendmill.schemas import MAX_CODE_LENGTH, TEXT

# Fits any integer a stored column can hold, with the remaining precision used for the scale.
_WIDE_DECIMAL = DecimalType(38, 19)


class Constraint(NamedTuple):
    """A validation rule for one column, defined by the condition that violates it."""

    column_name: str
    violation: str
    is_broken: Column


def code_constraints() -> list[Constraint]:
    """Return the constraints for a trimmed `stock_code`."""
    code = F.col("stock_code")
    return [
        Constraint("stock_code", "missing_code", code.isNull() | (code == "")),
        Constraint("stock_code", "too_long", F.length(code) > MAX_CODE_LENGTH),
    ]


def with_rejection_reason(
    df: DataFrame, constraints: Sequence[Constraint]
) -> DataFrame:
    """Add `reason`: the first violated constraint as 'column: violation', or null if valid."""
    reasons = (
        F.when(is_violated, f"{column}: {violation}")
        for column, violation, is_violated in constraints
    )
    return df.withColumn("reason", F.coalesce(*reasons))


def find_violations(
    df: DataFrame,
    id_col: str,
    constraints: Sequence[Constraint],
    keyed_df: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Return one row per constraint violation in `df` and per duplicate-key row in `keyed_df`."""
    source_id = F.col(id_col).alias("source_id")
    constraint_violations = df.select(
        source_id,
        explode_structs(
            F.when(is_violated, make_struct(column_name=column, violation=violation))
            for column, violation, is_violated in constraints
        ),
    )
    keyed_df = keyed_df.select(id_col, *key)
    duplicate_keys = keyed_df.groupBy(*key).count().filter(F.col("count") > 1)
    key_violations = salted_join(
        keyed_df, duplicate_keys, key, spread_by=id_col
    ).select(
        source_id,
        F.lit(key[0]).alias("column_name"),
        F.lit("repeated_key").alias("violation"),
    )
    return constraint_violations.unionByName(key_violations)


def find_lossy_casts(
    df: DataFrame, schema: StructType, id_cols: Sequence[str]
) -> DataFrame:
    """Find values that do not survive a round-trip cast to their column's type in `schema`.

    Returns `id_cols`, `column_name` and `loss`, plus `export_value` and `stored_value` as strings.
    `loss` is 'rounded', 'truncated', 'overflow' or 'unreadable'; the last two have no stored value.
    Numbers are compared numerically, even when given as strings. Nulls are never reported.
    """

    def check_cast(name: str, source_type: DataType, target_type: DataType) -> Column:
        original = value = F.col(name)
        if source_type == TEXT and isinstance(target_type, NumericType):
            value = original.try_cast(_WIDE_DECIMAL)
            source_type = _WIDE_DECIMAL
        is_decimal = isinstance(target_type, DecimalType)
        stored = (F.bround(value, target_type.scale) if is_decimal else value).try_cast(
            target_type
        )
        is_numeric = value.isNotNull() & isinstance(source_type, NumericType)
        loss_kind = (
            F.when(
                stored.isNull(), F.when(is_numeric, "overflow").otherwise("unreadable")
            )
            .when(stored.try_cast(source_type).eqNullSafe(value), None)
            .otherwise("rounded" if is_decimal else "truncated")
        )
        string_values = {
            "export_value": original.cast(TEXT),
            "stored_value": stored.cast(TEXT),
        }
        is_lossy = (
            original.isNotNull() & loss_kind.isNotNull() & (source_type != target_type)
        )
        return F.when(
            is_lossy, make_struct(column_name=name, loss=loss_kind, **string_values)
        )

    common_fields = (field for field in df.schema if field.name in schema.names)
    losses = (
        check_cast(field.name, field.dataType, schema[field.name].dataType)
        for field in common_fields
    )
    return df.select(*id_cols, explode_structs(losses))
