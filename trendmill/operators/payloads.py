"""Parse the exchange's raw monthly responses into typed bars."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.arguments import MonthRange
from trendmill.functions.columns import with_columns_no_pushdown
from trendmill.functions.dates import parse_roc_date
from trendmill.functions.numbers import FEED_FORMAT
from trendmill.functions.responses import (
    OK,
    REFUSED,
    USABLE_STATUSES,
    parse_data_rows,
    classify_response,
)
from trendmill.functions.text import is_storable_code, strip, strip_or_empty
from trendmill.operators.keyed import first_row_per_key, drop_exact_duplicates
from trendmill.schemas import BAR_KEY, BAR_VALUE_COLUMNS, MONTH_KEY, VALUE_TYPES

# Placeholders the feed uses in numeric fields: dashes, ex-rights and ex-dividend markers, and nulls.
KNOWN_MARKERS = (
    "",
    "--",
    "---",
    "----",
    "X0.00",
    "除權息",
    "除息",
    "除權",
    "null",
    "None",
)

UNANSWERED = "unanswered"
ACCEPTED = "accepted"

# Each row contains the date followed by the values. Extra cells are ignored.
_CELLS_PER_BAR = 1 + len(BAR_VALUE_COLUMNS)


def with_status(responses: DataFrame) -> DataFrame:
    """Add `status`, which classifies each response by its HTTP status and body."""
    return responses.withColumn(
        "status", classify_response(F.col("http_status"), F.col("body"))
    )


def is_usable() -> Column:
    """Return whether `status` marks a definitive response for the month: data or a refusal."""
    return F.col("status").isin(*USABLE_STATUSES)


def filter_by_months(responses: DataFrame, months: MonthRange | None) -> DataFrame:
    """Filter responses by requested month, or return all of them if `months` is None."""
    if months is None:
        return responses
    return responses.filter(F.col("request_date").between(*months.bounds))


def select_preferred_responses(responses: DataFrame) -> DataFrame:
    """Select the first usable response by endpoint priority for each load, symbol and month.

    The fallback endpoint only covers failures, so a refusal takes precedence over fallback data.
    If a month has no usable response, its first failed response is returned.
    """
    classified = with_status(responses).withColumn(
        "body", F.when(F.col("status") == OK, F.col("body"))
    )
    return first_row_per_key(
        classified, MONTH_KEY, [~is_usable(), "endpoint_rank", "response_id"]
    )


def summarize_month_outcomes(responses: DataFrame) -> DataFrame:
    """Return the selected response, attempt count and outcome per load, symbol and month.

    Responses are classified before aggregation to keep their bodies out of the shuffle.
    """
    outcome = (
        F.when(F.col("status") == REFUSED, "refused")
        .when(F.size(parse_data_rows(F.col("body"))) > 0, "data")
        .otherwise("empty")
    )
    candidate = F.when(
        is_usable(), F.struct("endpoint_rank", "response_id", outcome.alias("outcome"))
    )
    return (
        with_columns_no_pushdown(with_status(responses), {"offer": candidate})
        .groupBy(*MONTH_KEY)
        .agg(
            F.min("offer").alias("chosen"),
            F.count_distinct("response_id").alias("attempts"),
        )
        .select(
            *MONTH_KEY,
            "chosen.response_id",
            "chosen.endpoint_rank",
            "attempts",
            F.coalesce("chosen.outcome", F.lit("failed")).alias("outcome"),
        )
    )


def parsed_bars(responses: DataFrame) -> DataFrame:
    """Parse every distinct response, selected or not, into typed bars with `fault` and `cells`."""
    deduplicated = drop_exact_duplicates(
        responses.filter("http_status < 400"), "response_id"
    )
    data = F.when(F.col("status") == OK, parse_data_rows(F.col("body")))
    rows = _with_stripped_code(with_status(deduplicated)).select(
        "response_id", "stock_code", F.posexplode(data).alias("row_pos", "cells")
    )
    return typed_bars(rows.filter(F.size("cells") >= _CELLS_PER_BAR))


def parse_candidate_bars(
    selected_responses: DataFrame, *extra_columns: str
) -> DataFrame:
    """Parse selected responses into typed bars, plus one UNANSWERED row per failed month.

    Only rows with a `fault` keep their `cells`. `extra_columns` pass through from the responses.
    """
    rows = _with_stripped_code(selected_responses).select(
        *MONTH_KEY,
        "response_id",
        "status",
        *extra_columns,
        F.posexplode_outer(parse_data_rows(F.col("body"))).alias("row_pos", "cells"),
    )
    return (
        typed_bars(rows.filter((F.size("cells") >= _CELLS_PER_BAR) | ~is_usable()))
        .withColumn("fault", F.when(is_usable(), F.col("fault")).otherwise(UNANSWERED))
        .withColumn("cells", F.when(F.col("fault").isNotNull(), F.col("cells")))
        .drop("status")
    )


def parse_load_candidates(
    responses: DataFrame, months: MonthRange | None = None
) -> DataFrame:
    """Apply `parse_candidate_bars` to the preferred responses for the given months."""
    return parse_candidate_bars(
        select_preferred_responses(filter_by_months(responses, months))
    )


def typed_bars(rows: DataFrame) -> DataFrame:
    """Parse `cells` into a bar's date and values. `fault` holds the validation error, if any."""
    cells = _value_cell_expressions()
    typed = with_columns_no_pushdown(
        rows,
        {
            "trade_date": parse_roc_date("get(cells, 0)"),
            **{
                name: FEED_FORMAT.read(cell, VALUE_TYPES[name])
                for name, cell in cells.items()
            },
        },
    )
    overflow = reduce(
        or_, (FEED_FORMAT.overflows(cell, name) for name, cell in cells.items())
    )
    validation_error = (
        F.when(F.col("trade_date").isNull(), "bad_date")
        .when(overflow, "overflow")
        .when(~is_storable_code("stock_code"), "bad_code")
    )
    return typed.withColumn("fault", validation_error)


def _with_stripped_code(responses: DataFrame) -> DataFrame:
    return responses.withColumn("stock_code", strip("stock_code"))


def _value_cell_expressions() -> dict[str, str]:
    return {
        name: f"get(cells, {position})"
        for position, name in enumerate(BAR_VALUE_COLUMNS, 1)
    }


def bar_precedence() -> list[Column]:
    """Return the deduplication order: latest load first, then first occurrence within the load."""
    return [
        F.desc("load_id"),
        F.asc("request_date"),
        F.asc("response_id"),
        F.asc("row_pos"),
    ]


def deduplicate_bars(candidates: DataFrame) -> DataFrame:
    """Return the highest-precedence valid bar for each symbol and day."""
    valid_bars = candidates.filter(F.col("fault").isNull()).drop("fault", "cells")
    return first_row_per_key(valid_bars, BAR_KEY, bar_precedence())


def faults(candidates: DataFrame) -> DataFrame:
    """Return invalid bars and unanswered months with their source and failure `reason`."""
    return candidates.filter(F.col("fault").isNotNull()).select(
        *MONTH_KEY, "response_id", "row_pos", "cells", F.col("fault").alias("reason")
    )


def summarize_response_contributions(
    selected_responses: DataFrame, candidates: DataFrame, stored_bars: DataFrame
) -> DataFrame:
    """Count parsed, invalid and stored bars per selected response, and sum the stored closes."""
    parsed_stats = candidates.groupBy("response_id").agg(
        F.count("*").alias("parsed_bars"), F.count("fault").alias("faulty_bars")
    )
    stored_stats = stored_bars.groupBy("response_id").agg(
        F.count("*").alias("stored_bars"), F.sum("close_price").alias("close_sum")
    )
    count_columns = "parsed_bars", "faulty_bars", "stored_bars"
    return (
        selected_responses.filter(is_usable())
        .join(parsed_stats, "response_id", "left")
        .join(stored_stats, "response_id", "left")
        .selectExpr(
            "response_id",
            "true AS chosen",
            *count_columns,
            "CAST(close_sum AS DECIMAL(30, 2))",
        )
    )


def validate_loads(responses: DataFrame) -> DataFrame:
    """Return each load's counts and verdict. Any invalid bar or failed month rejects the load.

    All counts share one scan: each month yields at least one row and is counted on its first.
    """
    selected_responses = select_preferred_responses(responses).withColumn(
        "asked_code", F.col("stock_code")
    )
    cells = F.posexplode_outer(parse_data_rows(F.col("body"))).alias("row_pos", "cells")
    rows = _with_stripped_code(selected_responses).select("*", cells).drop("body")
    is_first_row = F.zeroifnull("row_pos") == 0
    is_bar = F.size("cells") >= _CELLS_PER_BAR
    valid_bar_key = F.when(is_bar & F.isnull("fault"), F.struct(*BAR_KEY))
    counts = (
        typed_bars(rows)
        .groupBy("load_id")
        .agg(
            F.count_distinct("asked_code").alias("symbol_count"),
            F.count_if(is_first_row).alias("month_count"),
            F.count_if(~is_usable()).alias("failed_months"),
            F.count(F.when(is_bar, F.col("fault"))).alias("faulty_bars"),
            F.count_distinct(valid_bar_key).alias("bar_count"),
        )
    )
    return _with_verdict(counts)


def validate_loads_from_candidates(
    responses: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Like `validate_loads`, but reuse saved `parse_load_candidates` output to avoid reparsing."""
    months = select_preferred_responses(responses).select(
        "load_id", "stock_code", "status"
    )
    request_counts = months.groupBy("load_id").agg(
        F.count_distinct("stock_code").alias("symbol_count"),
        F.count("*").alias("month_count"),
        F.count_if(~is_usable()).alias("failed_months"),
    )
    bar_counts = candidates.groupBy("load_id").agg(
        F.count_if(F.col("fault") != UNANSWERED).alias("faulty_bars"),
        F.count_distinct(F.when(F.isnull("fault"), F.struct(*BAR_KEY))).alias(
            "bar_count"
        ),
    )
    return _with_verdict(
        request_counts.join(bar_counts, "load_id", "left").fillna(
            0, bar_counts.columns[1:]
        )
    )


def _with_verdict(counts: DataFrame) -> DataFrame:
    verdict = (
        F.when(F.col("failed_months") > 0, "unreachable")
        .when(F.col("faulty_bars") > 0, "bad_rows")
        .when(F.col("bar_count") == 0, "empty")
        .otherwise(ACCEPTED)
    )
    return counts.withColumn("verdict", verdict)


def unparsed_cell_profile(bars: DataFrame) -> DataFrame:
    """Profile the raw cell values that parsed as null, to help detect new feed notations."""
    stack_args = ", ".join(
        f"'{name}', {cell}, {name} IS NULL"
        for name, cell in _value_cell_expressions().items()
    )
    return (
        bars.filter(" OR ".join(f"{name} IS NULL" for name in BAR_VALUE_COLUMNS))
        .selectExpr(
            "stock_code",
            f"stack({len(BAR_VALUE_COLUMNS)}, {stack_args}) AS (column_name, cell, unparsed)",
        )
        .filter("unparsed")
        .groupBy("column_name", strip_or_empty("cell").alias("cell_text"))
        .agg(
            F.count("*").alias("cell_count"),
            F.count_distinct("stock_code").alias("symbol_count"),
        )
        .withColumn("known_marker", F.col("cell_text").isin(*KNOWN_MARKERS))
    )


def build_request_grid(symbols: DataFrame, months: MonthRange) -> DataFrame:
    """Build a load's expected requests: the cross product of distinct trimmed codes and months."""
    first = F.lit(months.first.replace(day=1))
    last = F.lit(months.last.replace(day=1))
    month_starts = F.when(
        first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    )
    return (
        symbols.select(strip("stock_code").alias("stock_code"))
        .filter(F.col("stock_code") != "")
        .distinct()
        .select("stock_code", F.explode(month_starts).alias("month"))
        .select("stock_code", F.date_format("month", "yyyyMMdd").alias("request_date"))
    )


def month_coverage(grid: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each expected request's attempt count and coverage status across all loads."""
    attempts = (
        with_status(responses)
        .groupBy(strip("stock_code").alias("stock_code"), "request_date")
        .agg(
            F.count_distinct("response_id").alias("attempts"),
            F.max(is_usable()).alias("answered"),
        )
    )
    answered = F.col("answered")
    coverage = (
        F.when(answered, "answered").when(~answered, "failed").otherwise("missing")
    )
    return grid.join(attempts, ["stock_code", "request_date"], "left").select(
        "stock_code",
        "request_date",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        coverage.alias("coverage"),
    )


def reconcile(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Count matching, changed, feed-only and store-only bars per symbol and month."""
    feed_bar, stored_bar = F.col("fed"), F.col("held")
    joined = feed.select(*BAR_KEY, F.struct(*BAR_VALUE_COLUMNS).alias("fed")).join(
        stored.select(*BAR_KEY, F.struct(*BAR_VALUE_COLUMNS).alias("held")),
        list(BAR_KEY),
        "full",
    )
    close_differs = ~feed_bar["close_price"].eqNullSafe(stored_bar["close_price"])
    return joined.groupBy(
        "stock_code", F.trunc("trade_date", "month").alias("month_start")
    ).agg(
        F.count_if(feed_bar == stored_bar).alias("same_bars"),
        F.count_if(feed_bar != stored_bar).alias("changed_bars"),
        F.count_if((feed_bar != stored_bar) & close_differs).alias("changed_closes"),
        F.count_if(stored_bar.isNull()).alias("feed_only"),
        F.count_if(feed_bar.isNull()).alias("store_only"),
    )
