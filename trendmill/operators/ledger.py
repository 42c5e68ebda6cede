"""Track items quarantined by loads, backfill batches and the live feed, and their resolution.

An item's `subject` identifies the data it failed to deliver: a symbol-month or a symbol-day. A
valid delivery pairs a `subject` with the `delivery_id` of a load or batch that did deliver it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.functions.text import strip
from trendmill.operators import payloads
from trendmill.operators.deliveries import has_key
from trendmill.operators.skew import forward_fill
from trendmill.schemas import BAR_VALUE_COLUMNS, MONTH_KEY, QUARANTINE_LEDGER
from trendmill.sources.tables import conform_to_schema

MISSING_KEY = "missing_key"

_BAR_COLUMNS = "trade_date", "stock_code", *BAR_VALUE_COLUMNS


def _subject_json(period_col: str) -> Column:
    parts = F.array(
        F.lit(period_col), strip("stock_code"), F.col(period_col).cast("string")
    )
    return F.to_json(parts).alias("subject")


def _to_ledger_items(df: DataFrame, **columns: Column) -> DataFrame:
    optional_cols = "delivery_id", "settled_by", "request_date", "subject"
    return conform_to_schema(df.withColumns(columns), QUARANTINE_LEDGER, optional_cols)


def collect_response_faults(responses: DataFrame) -> DataFrame:
    """Collect `faults` per load, requested symbol and month that has bars or went unanswered."""
    preferred = payloads.select_preferred_responses(responses).withColumn(
        "asked_code", F.col("stock_code")
    )
    fault = F.when(F.isnotnull("fault"), F.struct("row_pos", "cells", "fault"))
    first_attempts = responses.groupBy(*MONTH_KEY).agg(
        F.min("response_id").alias("first_attempt")
    )
    return (
        payloads.parse_candidate_bars(preferred, "asked_code")
        .withColumn("stock_code", F.col("asked_code"))
        .groupBy(*MONTH_KEY, "response_id")
        .agg(F.collect_list(fault).alias("faults"))
        .join(first_attempts, list(MONTH_KEY))
    )


def split_load_entries(response_faults: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `collect_response_faults` output into quarantined months or bars, and valid months."""
    is_unanswered = F.col("fault") == payloads.UNANSWERED
    months = response_faults.select(
        "*", _subject_json("request_date"), F.col("load_id").alias("delivery_id")
    )
    items = _to_ledger_items(
        months.select("*", F.inline("faults")),
        item_kind=F.when(is_unanswered, "month").otherwise("bar"),
        source_id=F.when(is_unanswered, F.col("first_attempt")).otherwise(
            F.col("response_id")
        ),
        row_pos=F.zeroifnull("row_pos"),
        reason=F.col("fault"),
    )
    return items, months.filter("size(faults) = 0").select("subject", "delivery_id")


def split_staged_entries(validation_results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into quarantined items (those with a `fault`) and valid deliveries."""
    staged = validation_results.select(
        "*", _subject_json("trade_date"), F.col("batch_id").alias("delivery_id")
    )
    items = _to_ledger_items(
        staged.filter("fault IS NOT NULL"),
        item_kind=F.lit("staged"),
        source_id=F.col("row_id"),
        row_pos=F.lit(0),
        stock_code=F.col("cells.stock_code"),
        reason=F.col("fault"),
        cells=F.array(*(f"cells.{name}" for name in _BAR_COLUMNS)),
    )
    return items, staged.filter("fault IS NULL").select("subject", "delivery_id")


def build_keyless_update_items(updates: DataFrame) -> DataFrame:
    """Build ledger items for keyless deliveries. They identify no bar, so are never settled."""
    return _to_ledger_items(
        updates.filter(~has_key()),
        item_kind=F.lit("update"),
        source_id=F.col("update_id"),
        row_pos=F.lit(0),
        reason=F.lit(MISSING_KEY),
        cells=F.array(*(F.col(name).cast("string") for name in _BAR_COLUMNS)),
    )


def settled(items: DataFrame, valid_deliveries: DataFrame) -> DataFrame:
    """Set each item's `settled_by` to the next valid delivery of its subject, if any.

    Items and deliveries are unioned and forward-filled newest first. This avoids a many-to-many
    join, so a subject may have any number of both.
    """
    has_no_subject = F.isnull("subject")
    matching_deliveries = valid_deliveries.distinct().join(
        items.select("subject").distinct(), "subject", "semi"
    )
    events = (
        items.filter(~has_no_subject)
        .drop("settled_by")
        .unionByName(
            matching_deliveries.withColumn("settled_by", F.col("delivery_id")), True
        )
        .withColumns(
            {"_age": F.bitwise_not("delivery_id"), "_is_sound": F.isnull("item_kind")}
        )
    )
    order_by = ["_age", "_is_sound", "source_id"]
    filled_items = forward_fill(events, "settled_by", order_by, ["subject"]).filter(
        "NOT _is_sound"
    )
    return filled_items.select(*items.columns).union(items.filter(has_no_subject))


def summarize_ledger(items: DataFrame) -> DataFrame:
    """Count open and settled items by item kind and reason."""
    return items.groupBy("item_kind", "reason").agg(
        F.count_if(F.isnull("settled_by")).alias("open_items"),
        F.count("settled_by").alias("settled_items"),
    )
