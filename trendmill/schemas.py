"""Column names, keys and declared schemas of the tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)

MAX_CODE_LENGTH = 10
MAX_NAME_LENGTH = 100

# Bar value columns, in feed order. `capacity` is shares traded; `volume` is the monetary turnover.
VALUE_TYPES = {
    "capacity": BIGINT,
    "volume": DecimalType(20, 2),
    "open_price": PRICE,
    "high_price": PRICE,
    "low_price": PRICE,
    "close_price": PRICE,
    "price_change": PRICE,
    "trade_count": BIGINT,
}
BAR_VALUE_COLUMNS = tuple(VALUE_TYPES)

# Moving average window sizes, in rows of a symbol's history.
SPANS = (5, 10, 20, 60, 120, 240)
MA_TYPES = {f"ma{span}": PRICE for span in SPANS}
AVERAGES = tuple(MA_TYPES)

BAR_KEY = ("stock_code", "trade_date")
CONSTITUENT_KEY = ("stock_code", "snapshot_date")
MONTH_KEY = ("load_id", "stock_code", "request_date")
LEDGER_KEY = ("source_id", "item_kind", "row_pos")
SIGNAL_KEY = ("stock_code", "signal_date", "buy_or_sell")


def schema_of(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `fields`, followed by a nullable field for each keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


DAILY_PRICE = schema_of(trade_date=DATE, stock_code=TEXT, **VALUE_TYPES, trend=TEXT)
PRICE_UPDATES = schema_of(
    update_id=BIGINT,
    loaded_at=TIMESTAMP,
    trade_date=DATE,
    stock_code=TEXT,
    **VALUE_TYPES,
)
RAW_PAYLOAD = schema_of(
    response_id=BIGINT,
    load_id=BIGINT,
    fetched_at=TIMESTAMP,
    stock_code=TEXT,
    request_date=TEXT,
    endpoint_rank=INT,
    http_status=INT,
    body=TEXT,
)
STAGED_BARS = schema_of(
    row_id=BIGINT,
    batch_id=BIGINT,
    trade_date=TEXT,
    stock_code=TEXT,
    **dict.fromkeys(BAR_VALUE_COLUMNS, TEXT),
)
CONSTITUENTS = schema_of(
    snapshot_date=DATE, stock_code=TEXT, stock_name=TEXT, source_note=TEXT
)
WATCHLIST = schema_of(entry_id=BIGINT, stock_code=TEXT, stock_name=TEXT)
ANALYSIS_REQUESTS = schema_of(
    request_id=BIGINT,
    requested_at=TIMESTAMP,
    job_name=TEXT,
    stock_code=TEXT,
    ma_type=TEXT,
    lookback_days=TEXT,
    decision_days=TEXT,
    tolerance_days=TEXT,
)
CORPORATE_ACTIONS = schema_of(
    action_id=BIGINT,
    announced_at=TIMESTAMP,
    stock_code=TEXT,
    ex_date=DATE,
    split_ratio=DecimalType(10, 4),
    cash_dividend=DecimalType(14, 4),
)

# Lineage of a stored bar: a backfill batch and row, a load, or a delivery and its timestamp.
LINEAGE_TYPES = {
    "batch_id": BIGINT,
    "row_id": BIGINT,
    "load_id": BIGINT,
    "update_id": BIGINT,
    "loaded_at": TIMESTAMP,
}
INCOMING_BARS = schema_of(
    trade_date=DATE, stock_code=TEXT, **VALUE_TYPES, **LINEAGE_TYPES
)
STORED_PRICES = schema_of(*DAILY_PRICE, **MA_TYPES, **LINEAGE_TYPES)

# Per-symbol state held by the store. See `operators.symbol_states` for column descriptions.
INDICATORS = schema_of(trade_date=DATE, close_price=PRICE, **MA_TYPES, trend=TEXT)
TREND_SETTINGS = schema_of(span=INT, lookback=INT, decision=INT)
SYMBOL_STATES = schema_of(
    stock_code=TEXT,
    first_date=DATE,
    last_date=DATE,
    bar_count=BIGINT,
    averaged_count=BIGINT,
    months=ArrayType(schema_of(month=DATE, bar_count=BIGINT, averaged_count=BIGINT)),
    closes=ArrayType(BIGINT),
    context=ArrayType(INDICATORS),
    own_settings=TREND_SETTINGS,
    stale_from=DATE,
)

SIGNALS = schema_of(
    stock_code=TEXT,
    signal_date=DATE,
    buy_or_sell=TEXT,
    close_price=PRICE,
    ma20=PRICE,
    trend=TEXT,
    tolerance_days=INT,
)
LOAD_LEDGER = schema_of(
    load_id=BIGINT,
    symbol_count=BIGINT,
    month_count=BIGINT,
    failed_months=BIGINT,
    faulty_bars=BIGINT,
    bar_count=BIGINT,
    verdict=TEXT,
)
QUARANTINE_LEDGER = schema_of(
    item_kind=TEXT,
    source_id=BIGINT,
    row_pos=INT,
    delivery_id=BIGINT,
    stock_code=TEXT,
    reason=TEXT,
    settled_by=BIGINT,
    request_date=TEXT,
    cells=ArrayType(TEXT),
    subject=TEXT,
)
