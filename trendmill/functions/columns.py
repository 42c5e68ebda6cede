"""General helpers for building columns."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_sql(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Like `withColumns`, but takes SQL expression strings."""
    return rows.withColumns(
        {name: F.expr(sql_expr) for name, sql_expr in columns.items()}
    )


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns`, but blocks predicate pushdown so filters don't recompute the new columns.

    Spark pushes a filter below a projection by inlining the projected expressions into it. It
    can't push a filter below the generator that produces the columns here.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(dict(columns)).selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(columns)})))"
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once, even inside a filter or a `when` branch."""
    return F.transform(F.array(value), func)[0]


def make_struct(**fields: Column | str | int | float | None) -> Column:
    """Build a struct from the given fields. Non-Column values are treated as literals."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that emits one row per non-null struct."""
    return F.inline(F.array_compact(F.array(*structs)))
