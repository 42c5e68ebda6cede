"""Validation of the manually maintained watchlist, and dated snapshots of its constituents."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.functions.text import strip, remove_market_suffix
from trendmill.operators.calendar import as_of_join, with_calendar
from trendmill.operators.constraints import (
    Constraint,
    code_constraints,
    find_violations,
    with_rejection_reason,
)
from trendmill.operators.keyed import first_row_per_key
from trendmill.operators.skew import salted_join
from trendmill.schemas import MAX_NAME_LENGTH


def _watchlist_constraints() -> list[Constraint]:
    name_constraint = Constraint(
        "stock_name", "too_long", F.length("stock_name") > MAX_NAME_LENGTH
    )
    return [*code_constraints(), name_constraint]


def validate_watchlist(watchlist: DataFrame) -> DataFrame:
    """Trim each entry's code and add a rejection `reason`, which is null for valid entries."""
    return with_rejection_reason(
        watchlist.withColumn("stock_code", strip("stock_code")),
        _watchlist_constraints(),
    )


def find_watchlist_violations(watchlist: DataFrame) -> DataFrame:
    """Find the watchlist's violations of the constituent table's key and type constraints."""
    entries = watchlist.withColumn("stock_code", strip("stock_code"))
    keyed = entries.filter(F.col("stock_code") != "")
    return find_violations(
        entries, "entry_id", _watchlist_constraints(), keyed, ["stock_code"]
    )


def snapshot(validated: DataFrame, snapshot_date: date, source_note: str) -> DataFrame:
    """Return the latest valid entry per code, with the snapshot date and source note added."""
    if len(source_note) > MAX_NAME_LENGTH:
        raise ValueError(
            f"the source note must have at most {MAX_NAME_LENGTH} characters"
        )
    valid_entries = validated.filter(F.col("reason").isNull())
    return first_row_per_key(
        valid_entries, ["stock_code"], [F.desc("entry_id")]
    ).select(
        F.lit(snapshot_date).alias("snapshot_date"),
        "stock_code",
        "stock_name",
        F.lit(source_note).alias("source_note"),
    )


def normalize_codes(watchlist: DataFrame, bars: DataFrame) -> DataFrame:
    """Strip padding and the market suffix from each code, and flag whether it has stored prices."""
    entries = watchlist.select(
        "entry_id",
        F.col("stock_code").alias("raw_code"),
        remove_market_suffix("stock_code").alias("stock_code"),
    )
    priced_symbols = (
        bars.select("stock_code").distinct().withColumn("has_prices", F.lit(True))
    )
    return (
        salted_join(
            entries, priced_symbols, ["stock_code"], spread_by="entry_id", how="left"
        )
        .fillna({"has_prices": False})
        .select(*entries.columns, "has_prices")
    )


def get_current_symbols(constituents: DataFrame) -> DataFrame:
    """Return the codes in the latest snapshot."""
    latest_date = constituents.select(F.max("snapshot_date")).scalar()
    return constituents.filter(F.col("snapshot_date") == latest_date).select(
        "stock_code"
    )


def latest_name() -> Column:
    """Return an aggregate expression for the latest non-null `stock_name`."""
    name_date = F.when(F.col("stock_name").isNotNull(), F.col("snapshot_date"))
    return F.max_by("stock_name", name_date).alias("stock_name")


def build_membership_intervals(constituents: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots containing a symbol (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy("stock_code").orderBy("snapshot_date")
    )
    return (
        with_calendar(constituents, "snapshot_date")
        .withColumn("_missed", F.col("day_no") - row_number)
        .groupBy("stock_code", "_missed")
        .agg(
            F.min("snapshot_date").alias("joined_on"),
            F.max_by("next_day", "snapshot_date").alias("left_on"),
            F.count("*").cast("int").alias("snapshot_count"),
            latest_name(),
        )
        .drop("_missed")
    )


def filter_signals_by_membership(
    signals: DataFrame, constituents: DataFrame
) -> DataFrame:
    """Filter signals by point-in-time membership, adding `snapshot_date` and `stock_name`."""
    memberships = with_calendar(constituents, "snapshot_date")
    matched = as_of_join(
        signals, "signal_date", memberships, "snapshot_date", ["stock_name", "next_day"]
    )
    is_effective = F.col("next_day").isNull() | (
        F.col("signal_date") < F.col("next_day")
    )
    return matched.filter(F.col("snapshot_date").isNotNull() & is_effective).drop(
        "next_day"
    )
