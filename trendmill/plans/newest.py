"""Read each symbol's latest stored rows without scanning older months."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.arguments import parse_average_span
from trendmill.operators.averages import with_moving_averages
from trendmill.operators.keyed import filter_by_symbol, top_n_per_key
from trendmill.operators.trend import get_latest_window
from trendmill.plans.merges import is_maintained
from trendmill.schemas import BAR_KEY, SYMBOL_STATES
from trendmill.session import written
from trendmill.sources.versioned import Table


def newest_rows(
    table: Table, average: str, num_rows: int, stock_code: str | None = None
) -> DataFrame:
    """Return each symbol's latest `num_rows` rows with a non-null average, plus close and trend.

    `recency` 1 is the latest row. Each symbol's months are read newest first, starting with just
    enough to cover `num_rows` bars and doubling the number while null closes leave too few rows.
    If the table's averages aren't maintained, it is fully scanned and they are computed from closes.
    """
    if num_rows < 1:
        raise ValueError("the number of rows must be positive")
    span = parse_average_span(average)
    table = table.holding(stock_code)
    columns = *BAR_KEY, "close_price", f"ma{span}", "trend"
    if not is_maintained(table):
        prices = with_moving_averages(
            filter_by_symbol(table.read(), stock_code), [span]
        )
        return get_latest_window(prices.select(*columns), f"ma{span}", num_rows)

    states = filter_by_symbol(table.read_summaries(SYMBOL_STATES), stock_code).filter(
        f"bar_count >= {span}"
    )
    searches = states.selectExpr(
        "stock_code",
        "reverse(months.month) AS unread",
        f"size(filter(months, own -> bar_count - own.bar_count < {num_rows})) + 1 AS width",
        f"{num_rows} AS lacking",
    )
    batches = []
    while not batches or not searches.isEmpty():
        months = searches.selectExpr(
            "stock_code", "explode(slice(unread, 1, width)) AS month"
        )
        partition_rows = table.covering(
            months.withColumnRenamed("month", "trade_date")
        ).read()
        rows = partition_rows.dropna(subset=f"ma{span}").withColumn(
            "month", F.trunc("trade_date", "month")
        )
        batches.append(
            written(rows.join(months, ["stock_code", "month"], "semi").select(*columns))
        )
        searches = written(_filter_pending_searches(searches, batches[-1]))
    rows = reduce(DataFrame.union, batches)
    return top_n_per_key(
        rows, ["stock_code"], [F.desc("trade_date")], num_rows, "recency"
    )


def _filter_pending_searches(searches: DataFrame, batch: DataFrame) -> DataFrame:
    """Advance the searches past `batch`, keeping those that need rows and have unread months."""
    return (
        searches.join(batch.groupBy("stock_code").count(), "stock_code", "left")
        .selectExpr(
            "stock_code",
            "slice(unread, width + 1, size(unread)) AS unread",
            "2 * width AS width",
            "lacking - zeroifnull(count) AS lacking",
        )
        .filter("lacking > 0 AND size(unread) > 0")
    )
