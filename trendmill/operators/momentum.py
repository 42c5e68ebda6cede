"""Relative strength index (RSI), stochastic oscillator (%K and %D) and Bollinger Bands."""

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from trendmill.functions.numbers import to_cents
from trendmill.schemas import BAR_KEY
from trendmill.session import register_module_by_value

register_module_by_value(__name__)

RSI_PERIOD = 14
STOCHASTIC_PERIOD = 9
BOLLINGER_PERIOD = 20

_NEUTRAL_LEVEL = 50.0
_INDICATOR_COLUMNS = ("rsi14", "k9", "d9", "upper_band", "lower_band")


def momentum_indicators(bars: DataFrame) -> DataFrame:
    """Compute the indicators for bars where 0 < low <= close <= high, dropping all other bars.

    Each indicator is null during its warm-up period. RSI, %K and %D are recursive, which window
    functions cannot express, so the computation runs in a grouped Arrow UDF per symbol.
    """
    valid_bars = bars.where(
        "0 < low_price AND close_price BETWEEN low_price AND high_price"
    )
    prices_in_cents = (
        to_cents(f"{name}_price").alias(name) for name in ("low", "close", "high")
    )
    schema_fields = [
        "stock_code string",
        "trade_date date",
        *(f"{name} double" for name in _INDICATOR_COLUMNS),
    ]
    by_symbol = valid_bars.select(*BAR_KEY, *prices_in_cents).groupBy("stock_code")
    return by_symbol.applyInArrow(_compute_indicators, ", ".join(schema_fields))


def _compute_indicators(history: pa.Table) -> pa.Table:
    history = history.sort_by("trade_date")
    low, close, high = (
        history[name].to_numpy().astype(float) for name in ("low", "close", "high")
    )

    avg_gain, avg_loss = (
        _wilder_average(np.maximum(sign * np.diff(close), 0)) for sign in (1, -1)
    )
    lowest_low = _sliding_windows(low, STOCHASTIC_PERIOD).min(axis=1)
    highest_high = _sliding_windows(high, STOCHASTIC_PERIOD).max(axis=1)
    raw_k = _percent_or_neutral(
        close[STOCHASTIC_PERIOD - 1 :] - lowest_low, highest_high - lowest_low
    )
    k_line = _exponential_average(_NEUTRAL_LEVEL, raw_k, 1 / 3)[1:]
    d_line = _exponential_average(_NEUTRAL_LEVEL, k_line, 1 / 3)[1:]
    close_windows = _sliding_windows(close, BOLLINGER_PERIOD)
    middle_band = close_windows.mean(axis=1) / 100
    band_offset = 2 * close_windows.std(axis=1) / 100

    result = history.select(["stock_code", "trade_date"])
    indicators = (
        _percent_or_neutral(avg_gain, avg_gain + avg_loss),
        k_line,
        d_line,
        middle_band + band_offset,
        middle_band - band_offset,
    )
    for name, values in zip(_INDICATOR_COLUMNS, indicators):
        null_padding = pa.nulls(len(history) - len(values), pa.float64())
        result = result.append_column(
            name, pa.concat_arrays([null_padding, pa.array(values)])
        )
    return result


def _sliding_windows(values: np.ndarray, size: int) -> np.ndarray:
    return (
        sliding_window_view(values, size)
        if len(values) >= size
        else np.empty((0, size))
    )


def _percent_or_neutral(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.divide(
        100 * part, total, out=np.full(len(part), _NEUTRAL_LEVEL), where=total != 0
    )


def _exponential_average(seed: float, values: np.ndarray, alpha: float) -> np.ndarray:
    """Return the EMA of `values` with smoothing factor `alpha`, with `seed` as its first value."""
    return (
        pd.Series(np.append(seed, values))
        .ewm(alpha=alpha, adjust=False)
        .mean()
        .to_numpy()
    )


def _wilder_average(values: np.ndarray) -> np.ndarray:
    if len(values) < RSI_PERIOD:
        return np.empty(0)
    return _exponential_average(
        values[:RSI_PERIOD].mean(), values[RSI_PERIOD:], 1 / RSI_PERIOD
    )
