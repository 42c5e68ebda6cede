"""Exponential moving averages (EMAs) of the closing price."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from trendmill.schemas import BAR_KEY, DATE, SPANS, TEXT, schema_of
from trendmill.session import register_module_by_value

register_module_by_value(__name__)

EMA_SCHEMA = schema_of(
    stock_code=TEXT, trade_date=DATE, **{f"ema{span}": DoubleType() for span in SPANS}
)


def compute_exponential_averages(bars: DataFrame) -> DataFrame:
    """Compute `ema<span>` for every bar, with smoothing factor 2 / (span + 1).

    An EMA is recursive, which window functions cannot express, so it runs in a grouped Arrow UDF
    per symbol. Rows without a positive close get nulls and do not affect later values.
    """
    close = F.when(F.col("close_price") > 0, F.col("close_price").cast("double"))
    closes = bars.select(*BAR_KEY, close.alias("close"))
    return closes.groupBy("stock_code").applyInArrow(_compute_symbol_emas, EMA_SCHEMA)


def _compute_symbol_emas(history: pa.Table) -> pa.Table:
    history = history.sort_by("trade_date")
    closes = history["close"].to_pandas()
    null_mask = closes.isna().to_numpy()
    result = history.drop_columns("close")
    for span in SPANS:
        ema = closes.ewm(span=span, adjust=False, ignore_na=True).mean().to_numpy()
        result = result.append_column(f"ema{span}", pa.array(ema, mask=null_mask))
    return result
