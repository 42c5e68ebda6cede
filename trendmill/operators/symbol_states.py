"""Persisted per-symbol state that lets jobs run incrementally without rereading full history.

A state has the symbol's `first_date`, `last_date` and `bar_count`, the `averaged_count` of bars
that have all six averages, and:

* `closes`: the latest closes in cents, enough to compute any average from the latest month onward.
* `context`: the lookback rows that trends and signals need, regardless of age. For each average,
  these are the last non-null rows both within the latest month and before it.
* `months`: each month with bars, along with both cumulative counts at the start of that month.
  These determine exactly which months a backdated correction has to read.
* `own_settings`: per-symbol trend settings that override the market defaults.
* `stale_from`: the first date whose label may be inconsistent with the closes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.arguments import TrendSettings
from trendmill.functions.columns import with_sql
from trendmill.functions.series import series_window_sql
from trendmill.operators.signals import BREAKOUT_ROWS
from trendmill.operators.trend import settings_column
from trendmill.schemas import AVERAGES, INDICATORS, SPANS

_PRIOR_CLOSE_COUNT = max(SPANS) - 1
_DAYS_IN_MONTH = 31

# Number of rows with a non-null average that a trend or signal needs, including the current row.
_CONTEXT_ROWS = f"greatest(settings.lookback, {BREAKOUT_ROWS + 1})"

# Maps each count to the column whose non-null values it counts.
_COUNT_COLUMNS = {"bar_count": "trade_date", "averaged_count": AVERAGES[-1]}


def effective_settings(market_settings: TrendSettings | None) -> Column:
    """Return a symbol's `own_settings`, falling back to the market settings."""
    return F.coalesce("own_settings", settings_column(market_settings))


def apply_settings_overrides(
    states: DataFrame, overrides: DataFrame, market_settings: TrendSettings | None
) -> DataFrame:
    """Upsert `own_settings` overrides into the states. Null reverts to the market settings.

    A symbol whose effective settings change is marked stale from its first date. Symbols without
    bars also get a state.
    """
    updates = overrides.select("stock_code", F.struct("own_settings").alias("_choice"))
    own_settings = F.expr("if(_choice IS NULL, own_settings, _choice.own_settings)")
    is_unchanged = effective_settings(market_settings).eqNullSafe(F.col("_former"))
    stale_from = F.when(is_unchanged, F.col("stale_from")).otherwise(
        F.col("first_date")
    )
    return (
        states.join(updates, "stock_code", "full")
        .withColumns(
            {
                "_former": effective_settings(market_settings),
                "own_settings": own_settings,
            }
        )
        .withColumn("stale_from", stale_from)
        .drop("_choice", "_former")
    )


def rewound(states: DataFrame) -> DataFrame:
    """Roll back states, which must have `settings`, to reprocess from their `first_change`.

    Reprocessing starts at `changed_month` if that is the symbol's latest month or later. Otherwise
    it starts at the last month that covers the change's full lookback, and the cached closes and
    context are cleared. `read_from` is the start month, and `read_months` lists the symbol's months
    from then on.
    """

    def counts_before_sql(month: str) -> str:
        totals = ", ".join(f"zeroifnull({name}) AS {name}" for name in _COUNT_COLUMNS)
        month_entry = f"get(filter(months, own -> own.month >= {month}), 0)"
        return f"coalesce({month_entry}, struct({month} AS month, {totals}))"

    covers_lookback = f"""own.bar_count = 0 OR (own.bar_count <= _at.bar_count - {_PRIOR_CLOSE_COUNT}
        AND own.averaged_count <= _at.averaged_count - {_CONTEXT_ROWS})"""
    lookback_month = f"array_max(filter(months, own -> {covers_lookback}).month)"
    change_exprs = {
        "_at": counts_before_sql("changed_month"),
        "_is_carried": "last_date IS NULL OR changed_month >= trunc(last_date, 'month')",
    }
    rollback_exprs = {
        "read_months": "filter(months.month, month -> month >= read_from)",
        "months": "filter(months, own -> own.month < read_from)",
        "closes": f"""if(_is_carried AND closes IS NOT NULL,
            slice(closes, int(bar_count - _at.bar_count) + 1, {_PRIOR_CLOSE_COUNT}), array())""",
        "context": "filter(context, own -> _is_carried AND own.trade_date < read_from)",
        **{name: f"_at.{name}" for name in _COUNT_COLUMNS},
    }
    read_from = (
        f"if(_is_carried, changed_month, least(changed_month, {lookback_month}))"
    )
    return (
        states.withColumn("changed_month", F.trunc("first_change", "month"))
        .transform(with_sql, change_exprs)
        .transform(with_sql, {"read_from": read_from})
        .transform(with_sql, {"_at": counts_before_sql("read_from")})
        .transform(with_sql, rollback_exprs)
        .drop("_at", "_is_carried", "last_date")
    )


def advance_states(states: DataFrame, rows: DataFrame) -> DataFrame:
    """Update rolled-back or empty states with all subsequent rows of each symbol's history.

    The rows must have indicators and `settings`. `is_stale` flags rows whose label may be outdated,
    and `is_carried` flags rows copied from the state's own context.
    """
    desc_window = series_window_sql(order="trade_date DESC")
    over_cumulative = f"OVER ({desc_window} ROWS UNBOUNDED PRECEDING)"
    position_exprs = {
        "_is_newest": f"month = first(month) {over_cumulative}",
        "_opens_month": f"NOT is_carried AND NOT month <=> lead(month) OVER ({desc_window})",
        **{
            name: f"count({column}) {over_cumulative}"
            for name, column in _COUNT_COLUMNS.items()
        },
    }
    context_window = f"{series_window_sql('_is_newest', order='trade_date DESC')} ROWS UNBOUNDED PRECEDING"
    is_context_row = " OR ".join(
        f"({name} IS NOT NULL AND count({name}) OVER ({context_window}) <= {_CONTEXT_ROWS})"
        for name in ("trade_date", *AVERAGES)
    )

    def collect_sorted_sql(condition: str, *columns: str) -> str:
        return f"sort_array(collect_list(if({condition}, struct({', '.join(columns)}), NULL)))"

    is_recent = f"NOT is_carried AND bar_count <= {_PRIOR_CLOSE_COUNT + _DAYS_IN_MONTH}"
    needs_relabel = "is_stale AND settings IS NOT NULL"
    summary = f"""struct(
        min(trade_date) AS first_date, max(trade_date) AS last_date,
        {", ".join(f"max(if(is_carried, 0, {name})) AS {name}" for name in _COUNT_COLUMNS)},
        {collect_sorted_sql("_opens_month", "month", *_COUNT_COLUMNS)} AS months,
        {collect_sorted_sql(is_recent, "trade_date", "bigint(close_price * 100) AS cents")}.cents AS closes,
        {collect_sorted_sql("_is_needed", *INDICATORS.names)} AS context,
        min(if({needs_relabel}, trade_date, NULL)) AS stale_from)"""
    updates = (
        rows.withColumn("month", F.trunc("trade_date", "month"))
        .transform(with_sql, position_exprs)
        .transform(with_sql, {"_is_needed": is_context_row})
        .filter(
            f"is_carried OR _opens_month OR _is_needed OR ({is_recent}) OR ({needs_relabel})"
        )
        .groupBy("stock_code")
        .agg(F.expr(summary).alias("added"))
    )

    # Rows were counted latest first, so subtract from the totals to get counts before each month.
    totals = {
        name: f"zeroifnull({name}) + zeroifnull(added.{name})"
        for name in _COUNT_COLUMNS
    }
    prior_counts = ", ".join(
        f"{total} - own.{name} AS {name}" for name, total in totals.items()
    )
    months = (
        f"transform(added.months, own -> struct(own.month AS month, {prior_counts}))"
    )
    closes = "concat(reverse(added.closes), coalesce(closes, array()))"
    return updates.join(states, "stock_code", "full").selectExpr(
        "stock_code",
        "least(first_date, added.first_date) AS first_date",
        "added.last_date",
        *(f"{total} AS {name}" for name, total in totals.items()),
        f"concat(coalesce(months, array()), {months}) AS months",
        f"slice({closes}, 1, {_PRIOR_CLOSE_COUNT + _DAYS_IN_MONTH}) AS closes",
        "added.context",
        "own_settings",
        "least(stale_from, added.stale_from) AS stale_from",
    )
