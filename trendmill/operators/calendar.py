"""Calendar lookups and as-of joins based on the dates present in a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.functions.series import cumulative_frame


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Add `day_no`, `previous_day` and `next_day`, based on the table's distinct dates.

    Regardless of table size, the calendar has at most 366 rows of four integers per year, and under
    four million rows up to year 9999. It is therefore safe to number in one task and broadcast.
    """
    window = Window.orderBy(date_col)
    calendar = (
        df.select(date_col)
        .distinct()
        .select(
            date_col,
            F.row_number().over(window).alias("day_no"),
            F.lag(date_col).over(window).alias("previous_day"),
            F.lead(date_col).over(window).alias("next_day"),
        )
    )
    return df.join(F.broadcast(calendar), date_col)


def as_of_join(
    df: DataFrame,
    date_col: str,
    history: DataFrame,
    history_date_col: str,
    columns: Sequence[str],
    allow_same_day: bool = True,
) -> DataFrame:
    """Add `history_date_col` and `columns` from the symbol's latest history row as of `date_col`.

    The tables are unioned and sorted per symbol to avoid a range join. Both must have only a few
    rows per symbol and date. If `allow_same_day` is false, only earlier dates match.
    """
    timeline = df.withColumn("_day", F.col(date_col)).unionByName(
        history.select(
            "stock_code",
            F.col(history_date_col).alias("_day"),
            F.struct(history_date_col, *columns).alias("_known"),
        ),
        allowMissingColumns=True,
    )
    is_left_row = F.col("_known").isNull()
    window = Window.partitionBy("stock_code").orderBy(
        "_day", is_left_row if allow_same_day else ~is_left_row
    )
    return (
        timeline.withColumn(
            "_latest", F.last("_known", ignorenulls=True).over(cumulative_frame(window))
        )
        .filter(is_left_row)
        .select(*df.columns, "_latest.*")
    )
