"""Key-based filtering, ranking, deduplication, upserts and validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.arguments import validate_code
from trendmill.functions.columns import with_sql

UPDATED = "updated"
INSERTED = "inserted"
KEPT = "kept"


def filter_by_symbol(rows: DataFrame, code: str | None) -> DataFrame:
    """Return one symbol's rows, or all rows if `code` is None. An unknown code matches no rows."""
    return (
        rows
        if code is None
        else rows.filter(F.col("stock_code") == validate_code(code))
    )


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `rank_col`.

    Spark limits each input partition to `n` rows per key before the shuffle (for `n` up to
    1,000), so even a heavily skewed key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the entire first row for each key, preserving its null values."""
    return top_n_per_key(rows, key, order_by, 1, "_rank").drop("_rank")


def drop_exact_duplicates(rows: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate identical rows by their ID, which is cheaper than comparing wide rows in full."""
    return first_row_per_key(rows, [id_col], [id_col])


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Merge two tables that are each unique on a (symbol, date) key, and add `merge_action`.

    An incoming row overwrites all the columns it has, even with nulls. Columns found only in
    `stored` keep their value, and are null on inserted rows. No keys are deleted. `precedence` is a
    list of SQL sort expressions; a stored row that sorts after the incoming row is kept.

    Rows are matched with a union and a window instead of a join. The result is ordered by symbol
    and date, so the downstream averages and write need no additional shuffle or sort.
    """
    symbol_col, date_col = key
    stored_only_cols = [name for name in stored.columns if name not in incoming.columns]
    combined = stored.withColumn("_incoming", F.lit(False)).unionByName(
        incoming.withColumn("_incoming", F.lit(True)), allowMissingColumns=True
    )
    window_sql = f"PARTITION BY {symbol_col} ORDER BY {', '.join([date_col, *precedence])}, _incoming"
    lag_exprs = {
        f"_earlier_{name}": f"lag({name}) OVER ({window_sql})"
        for name in stored_only_cols
    }
    match_exprs = {
        "_replaces": f"_incoming AND lag({date_col}) OVER ({window_sql}) <=> {date_col}",
        "_replaced": f"lead({date_col}) OVER ({window_sql}) <=> {date_col}",
    }
    merge_exprs = {
        name: f"if(_replaces, _earlier_{name}, {name})" for name in stored_only_cols
    }
    action_expr = f"if(_replaces, '{UPDATED}', if(_incoming, '{INSERTED}', '{KEPT}'))"
    return (
        with_sql(combined, lag_exprs | match_exprs)
        .filter("NOT _replaced")
        .transform(with_sql, {**merge_exprs, "merge_action": action_expr})
        .drop("_incoming", *lag_exprs, *match_exprs)
    )


def key_checked(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows, grouped by the first key column and sorted; a null or repeated key fails the job.

    The check rides on the pass that consumes the rows, so it costs no scan of its own.
    """
    sort_cols = key[1:] or key
    window_sql = f"PARTITION BY {key[0]} ORDER BY {', '.join(sort_cols)}"
    is_duplicate = " AND ".join(
        f"lag({name}) OVER ({window_sql}) <=> {name}" for name in sort_cols
    )
    return _assert_valid_keys(rows, key, is_duplicate)


def null_key_checked(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pass rows through without a shuffle, failing the job if any key column is null."""
    return _assert_valid_keys(rows, key, repeated="false")


def _assert_valid_keys(rows: DataFrame, key: Sequence[str], repeated: str) -> DataFrame:
    has_null_key = " OR ".join(f"{name} IS NULL" for name in key)
    error_message = f"'null or repeated key ' || string(struct({', '.join(key)}))"
    return (
        with_sql(rows, {"_bad_key": f"{has_null_key} OR ({repeated})"})
        .filter(f"assert_true(NOT _bad_key, {error_message}) IS NULL")
        .drop("_bad_key")
    )
