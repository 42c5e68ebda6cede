"""Reusable DuckDB expressions and subqueries for building each query's reference SQL.

They implement each rule as directly as possible and share no code with the Spark operators.
"""

UP = "'上漲趨勢'"
DOWN = "'下跌趨勢'"
FLAT = "'盤整整理'"
TREND_LABELS = f"({UP}, {DOWN}, {FLAT})"
SPANS = (5, 10, 20, 60, 120, 240)
MA_COLUMNS = "ma5, ma10, ma20, ma60, ma120, ma240"
VALUE_COLUMNS = "capacity, volume, open_price, high_price, low_price, close_price, price_change, trade_count"
VALUE_NAMES = VALUE_COLUMNS.split(", ")
SYMBOL_WINDOW = "PARTITION BY stock_code ORDER BY trade_date"

_COUNT_COLUMNS = ("capacity", "trade_count")


def strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g')"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def divide_half_even(dividend: str, divisor: str | int) -> str:
    quotient = f"(abs({dividend}) // {divisor})"
    twice_remainder = f"2 * (abs({dividend}) % {divisor})"
    return f"""(sign({dividend}) * ({quotient} + CASE
        WHEN {twice_remainder} > {divisor} THEN 1
        WHEN {twice_remainder} = {divisor} THEN {quotient} % 2
        ELSE 0 END))"""


def change(new: str, old: str) -> str:
    return (
        f"CASE WHEN {new} > 0 AND {old} > 0 THEN {new}::DOUBLE / {old}::DOUBLE - 1 END"
    )


def label(up_days: str, down_days: str, decision_days: str | int) -> str:
    return f"""CASE WHEN {up_days} >= {decision_days} THEN {UP}
        WHEN {down_days} >= {decision_days} THEN {DOWN} ELSE {FLAT} END"""


def averaged(
    bars: str, spans: tuple[int, ...] = SPANS, date_column: str = "trade_date"
) -> str:
    """Build a subquery that adds moving averages to `bars` using sliding window frames."""

    def build_ma_expr(span: int) -> str:
        window = f"(PARTITION BY stock_code ORDER BY {date_column} ROWS {span - 1} PRECEDING)"
        mean_cents = divide_half_even(
            f"sum((close_price * 100)::BIGINT) OVER {window}", span
        )
        return f"""CASE WHEN count(close_price) OVER {window} = {span}
            THEN ({mean_cents}::BIGINT * 0.01)::DECIMAL(10, 2) END AS ma{span}"""

    return f"(SELECT *, {', '.join(map(build_ma_expr, spans))} FROM {bars})"


def with_trend(
    prices: str, ma_column: str = "ma20", lookback_days: int = 5, decision_days: int = 3
) -> str:
    """Build a subquery adding `ma_step`, `up_days`, `down_days` and `fresh_trend` to `prices`."""
    series = f"PARTITION BY stock_code, {ma_column} IS NULL ORDER BY trade_date"
    return f"""(
        SELECT *, CASE WHEN {ma_column} IS NOT NULL
            THEN {label("up_days", "down_days", decision_days)} END AS fresh_trend
        FROM (
            SELECT *,
                CASE WHEN {ma_column} IS NOT NULL
                    THEN ({count_where("ma_step > 0")} OVER steps)::INT END AS up_days,
                CASE WHEN {ma_column} IS NOT NULL
                    THEN ({count_where("ma_step < 0")} OVER steps)::INT END AS down_days
            FROM (
                SELECT *, sign({ma_column} - lag({ma_column}) OVER ({series}))::INT AS ma_step
                FROM {prices})
            WINDOW steps AS ({series} ROWS {lookback_days - 2} PRECEDING)))"""


def with_indicators(bars: str) -> str:
    """Build a subquery that adds all moving averages and recomputes `trend` with the defaults."""
    return (
        f"(SELECT * REPLACE (fresh_trend AS trend) FROM {with_trend(averaged(bars))})"
    )


def with_per_request_trend(prices: str, series: str = "stock_code") -> str:
    """Like `with_trend`, but read the request parameters from each row and add `ma_value`."""
    when_clauses = " ".join(f"WHEN 'MA{span}' THEN ma{span}" for span in SPANS)
    window = f"PARTITION BY {series}, ma_value IS NULL ORDER BY trade_date"
    return f"""(
        SELECT *, if(ma_value IS NULL, NULL, {label("up_days", "down_days", "decision_days")})
            AS fresh_trend
        FROM (
            SELECT *, ({count_where("step > 0 AND lookback_period > 1")} OVER w)::INT AS up_days,
                ({count_where("step < 0 AND lookback_period > 1")} OVER w)::INT AS down_days
            FROM (
                SELECT *, ma_value - lag(ma_value) OVER ({window}) AS step
                FROM (SELECT *, CASE moving_average {when_clauses} END AS ma_value FROM {prices}))
            WINDOW w AS ({window} ROWS greatest(lookback_period - 2, 0) PRECEDING)))"""


PRICES = averaged("daily_price", (20,))

UNPIVOTED_AVERAGES = f"""(
    SELECT stock_code, trade_date, close_price, base AS ma20, trend, upper(name) AS moving_average,
        name[3:]::INT AS span, ma_value
    FROM (
        UNPIVOT (SELECT *, ma20 AS base FROM {averaged("daily_price")})
        ON {MA_COLUMNS} INTO NAME name VALUE ma_value))"""


def detect_breakouts(relation: str, series: str = SYMBOL_WINDOW) -> str:
    """Build a subquery that detects rule 1 and rule 5 signals in `relation`."""
    return f"""(SELECT * FROM (
        SELECT *, trade_date AS signal_date, NULL::INT AS tolerance_days,
            lag(trend) OVER ({series}) AS previous_trend,
            CASE
                WHEN close_price > ma20 AND {count_where("close_price < ma20")} OVER recent >= 6
                    AND [previous_trend, trend] IN ([{DOWN}, {FLAT}], [{FLAT}, {UP}])
                    THEN 'Buy_Granville1'
                WHEN close_price < ma20 AND {count_where("close_price > ma20")} OVER recent >= 6
                    AND [previous_trend, trend] IN ([{UP}, {FLAT}], [{FLAT}, {DOWN}])
                    THEN 'Sell_Granville5'
            END AS buy_or_sell
        FROM {relation} WHERE ma20 IS NOT NULL
        WINDOW recent AS ({series} ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING))
    WHERE buy_or_sell IS NOT NULL)"""


def detect_false_breaks(relation: str, series: str = SYMBOL_WINDOW) -> str:
    """Build a subquery that detects rule 2 and rule 6 signals in `relation`.

    Recent closes are encoded as A (above), B (below) or E (equal to MA20) and matched by regex.
    """
    return f"""(SELECT * EXCLUDE (sides) FROM (
        SELECT *, trade_date AS signal_date,
            CASE
                WHEN trend = {UP} AND regexp_matches(sides, 'AB{{1,5}}AA$') THEN 'Buy_Granville2'
                WHEN trend = {DOWN} AND regexp_matches(sides, 'BA{{1,5}}BB$') THEN 'Sell_Granville6'
            END AS buy_or_sell,
            length(regexp_extract(sides, '(A+|B+)..$', 1))::INT AS tolerance_days
        FROM (
            SELECT *, string_agg(['B', 'E', 'A'][sign(close_price - ma20) + 2], '')
                OVER ({series} ROWS 7 PRECEDING) AS sides
            FROM {relation} WHERE ma20 IS NOT NULL))
    WHERE buy_or_sell IS NOT NULL)"""


def signals(prices: str, series: str = SYMBOL_WINDOW) -> str:
    """Build a subquery that applies all four signal rules to `prices` rows with a trend label."""
    return f"""(
        WITH labelled AS (SELECT * FROM {prices} WHERE trend IS NOT NULL)
        SELECT * FROM {detect_breakouts("labelled", series)}
        UNION ALL BY NAME
        SELECT * FROM {detect_false_breaks("labelled", series)})"""


def compute_signals_from_bars(bars: str) -> str:
    """Build a subquery that computes the signal table from the closing prices in `bars`."""
    prices = f"""(SELECT stock_code, trade_date, close_price, ma20, fresh_trend AS trend
        FROM {with_trend(averaged(bars, (20,)))})"""
    return f"""(
        SELECT stock_code, signal_date, buy_or_sell, close_price, ma20, trend, tolerance_days
        FROM {signals(prices)})"""


STORED_SIGNALS = signals(PRICES)

DETECTED_SIGNALS = f"""(
    WITH prices AS {PRICES}, labelled AS (SELECT * FROM prices WHERE trend IS NOT NULL)
    SELECT 'rule1' AS detector, * FROM {detect_breakouts("prices")} WHERE buy_or_sell LIKE 'Buy%'
    UNION ALL BY NAME SELECT 'rule1_5' AS detector, * FROM {detect_breakouts("labelled")}
    UNION ALL BY NAME
    SELECT 'rule2' AS detector, * FROM {detect_false_breaks("prices")} WHERE buy_or_sell LIKE 'Buy%'
    UNION ALL BY NAME SELECT 'rule2_6' AS detector, * FROM {detect_false_breaks("labelled")})"""

FORWARD_RETURNS = f"""(
    WITH numbered AS (SELECT *, row_number() OVER ({SYMBOL_WINDOW}) AS n FROM daily_price)
    SELECT start.stock_code, start.trade_date AS signal_date, horizon_days,
        later.trade_date AS exit_date, later.close_price AS exit_close,
        {change("later.close_price", "start.close_price")} AS forward_return
    FROM (SELECT *, unnest([5, 20, 60]) AS horizon_days FROM numbered) start
    LEFT JOIN numbered later
        ON later.stock_code = start.stock_code AND later.n = start.n + horizon_days)"""

SIGNAL_OUTCOMES = f"""(
    SELECT *, if(buy_or_sell LIKE 'Buy%', forward_return > 0, forward_return < 0) AS hit
    FROM {STORED_SIGNALS} JOIN {FORWARD_RETURNS} USING (stock_code, signal_date))"""

DELIVERIES = """(
    SELECT DISTINCT * FROM price_updates WHERE stock_code IS NOT NULL AND trade_date IS NOT NULL)"""

LATEST_DELIVERIES = f"""(
    SELECT DISTINCT ON (stock_code, trade_date) * FROM {DELIVERIES}
    ORDER BY loaded_at DESC, update_id DESC)"""


def merged(incoming: str) -> str:
    """Build a subquery that returns `daily_price` with the `incoming` bars upserted."""
    return f"""(
        WITH incoming AS {incoming}
        SELECT incoming.*, held.trend,
            if(held.stock_code IS NULL, 'inserted', 'updated') AS merge_action
        FROM incoming LEFT JOIN daily_price held
            ON held.stock_code = incoming.stock_code AND held.trade_date = incoming.trade_date
        UNION ALL BY NAME
        SELECT *, 'kept' AS merge_action
        FROM daily_price ANTI JOIN incoming USING (stock_code, trade_date))"""


CORRECTED_PRICES = merged(LATEST_DELIVERIES)


def _cast_values(relation: str) -> str:
    """Build a subquery casting each cleaned `<name>_text` to `<name>`, with overflow flags."""

    def build_cast_expr(name: str) -> str:
        is_number = (
            rf"regexp_full_match({name}_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        )
        wide_decimal = (
            f"try_cast(if({is_number}, {name}_text, NULL) AS DECIMAL(38, 18))"
        )
        if name in _COUNT_COLUMNS:
            value = f"try_cast(trunc({wide_decimal}) AS BIGINT)"
        else:
            cents = divide_half_even(
                f"replace({wide_decimal}::VARCHAR, '.', '')::HUGEINT", 10**16
            )
            precision = 20 if name == "volume" else 10
            value = (
                f"try_cast({cents}::DECIMAL(30, 0) * 0.01 AS DECIMAL({precision}, 2))"
            )
        return f"{value} AS {name}, {is_number} AND {name} IS NULL AS {name}_overflows"

    any_overflow = " OR ".join(f"{name}_overflows" for name in VALUE_NAMES)
    return f"""(SELECT *, coalesce({any_overflow}, false) AS overflows
        FROM (SELECT *, {", ".join(map(build_cast_expr, VALUE_NAMES))} FROM {relation}))"""


RESPONSES = """(
    SELECT *, coalesce(http_status < 400 AND json_type(answer) = 'OBJECT', false) AS usable,
        coalesce(usable AND (answer ->> 'stat') = 'OK', false) AS ok
    FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL)::JSON AS answer FROM raw_payload))"""

SELECTED_RESPONSES = f"""(
    SELECT DISTINCT ON (load_id, stock_code, request_date) * FROM {RESPONSES}
    WHERE usable ORDER BY endpoint_rank, response_id)"""


def parse_bars(responses: str) -> str:
    """Build a subquery that parses `responses` into typed bars with `cells` and `fault` columns."""
    text_exprs = ", ".join(
        f"""regexp_replace(regexp_replace({strip(f"cells[{index}]")}, '[, +▲△]', '', 'g'),
            '[▼▽]', '-', 'g') AS {name}_text"""
        for index, name in enumerate(VALUE_NAMES, start=2)
    )
    rows = rf"""(
        SELECT *, {text_exprs},
            try_cast(split(regexp_extract({strip("cells[1]")}, '^\d+/\d+/\d+$'), '/') AS INT[])
                AS ymd
        FROM (
            SELECT load_id, request_date, response_id, {strip("stock_code")} AS stock_code,
                (generate_subscripts(answer -> '$.data[*]', 1) - 1)::INT AS row_pos,
                unnest(answer -> '$.data[*]') ->> '$[*]' AS cells
            FROM {responses} WHERE ok)
        WHERE len(cells) >= 9)"""
    return f"""(
        SELECT *, try(make_date(ymd[1] + 1911, ymd[2], ymd[3])) AS trade_date,
            CASE WHEN trade_date IS NULL THEN 'bad_date' WHEN overflows THEN 'overflow'
                WHEN length(stock_code) NOT BETWEEN 1 AND 10 THEN 'bad_code' END AS fault
        FROM {_cast_values(rows)})"""


def winning(condition: str = "true") -> str:
    """Build a subquery that deduplicates bars by symbol and date, preferring the latest load.

    Only valid bars from the selected responses are considered, filtered by `condition`.
    """
    return f"""(
        SELECT DISTINCT ON (stock_code, trade_date)
            stock_code, trade_date, load_id, response_id, {VALUE_COLUMNS}
        FROM {parse_bars(SELECTED_RESPONSES)} WHERE fault IS NULL AND {condition}
        ORDER BY load_id DESC, request_date, response_id, row_pos)"""


def _parse_staged_bars() -> str:
    text_exprs = ", ".join(
        f"replace({strip(name)}, ',', '{'' if name in _COUNT_COLUMNS else ','}') AS {name}_text"
        for name in VALUE_NAMES
    )
    return _cast_values(rf"""(
        SELECT row_id, batch_id, {strip("stock_code")} AS stock_code, {text_exprs},
            try_cast(regexp_extract({strip("trade_date")}, '^\d{{4}}-\d\d-\d\d$') AS DATE)
                AS trade_date
        FROM staged_bars)""")


STAGED = _parse_staged_bars()


def _parse_integer(column: str) -> str:
    return rf"try_cast(regexp_extract({strip(column)}, '^[+-]?\d{{1,9}}$') AS INT)"


VALIDATED_REQUESTS = f"""(
    SELECT *, CASE
        WHEN coalesce(job_name, '') NOT IN ('trend', 'rule1', 'rule1_5', 'rule2', 'rule2_6')
            THEN 'unknown_job'
        WHEN job_name = 'trend' AND (lookback_period IS NULL OR decision_days IS NULL)
            THEN 'not_integer'
        WHEN stock_code = '' THEN 'empty_code'
        WHEN job_name = 'trend'
            AND moving_average NOT IN ('MA5', 'MA10', 'MA20', 'MA60', 'MA120', 'MA240')
            THEN 'bad_average'
        WHEN job_name = 'trend' AND decision_days NOT BETWEEN 1 AND lookback_period THEN 'bad_days'
        WHEN job_name = 'rule2' AND tolerance NOT BETWEEN 1 AND 6 THEN 'bad_tolerance'
        WHEN job_name = 'rule2_6' AND tolerance NOT BETWEEN 1 AND 5 THEN 'bad_tolerance'
        ELSE 'ok' END AS verdict
    FROM (
        SELECT DISTINCT request_id, requested_at, job_name,
            coalesce({strip("stock_code")}, '') AS stock_code,
            coalesce(upper({strip("ma_type")}), '') AS moving_average,
            {_parse_integer("lookback_days")} AS lookback_period,
            {_parse_integer("decision_days")} AS decision_days,
            coalesce({_parse_integer("tolerance_days")}, 0) AS tolerance
        FROM analysis_requests))"""

VALID_REQUESTS = f"(SELECT * FROM {VALIDATED_REQUESTS} WHERE verdict = 'ok')"
TREND_REQUESTS = f"(SELECT * FROM {VALID_REQUESTS} WHERE job_name = 'trend')"
