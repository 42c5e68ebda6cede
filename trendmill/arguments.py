"""Analysis arguments, validated before any plan is built. Invalid values raise ValueError."""

from dataclasses import dataclass
from datetime import date

from trendmill.schemas import SPANS

AVERAGE_SPANS = {f"MA{span}": span for span in SPANS}

# Number of most recent rows shown per symbol in reports.
REPORT_ROWS = 10


def validate_code(code: str) -> str:
    """Return the trimmed stock code, or raise ValueError if it is blank."""
    if not code.strip():
        raise ValueError("the stock code must not be empty")
    return code.strip()


def parse_average_span(name: str) -> int:
    """Return the window size in rows for a name like 'MA20', ignoring case and padding."""
    span = AVERAGE_SPANS.get(name.strip().upper())
    if span is None:
        raise ValueError(
            f"unknown average {name!r}: choose one of {', '.join(AVERAGE_SPANS)}"
        )
    return span


@dataclass(frozen=True)
class TrendSettings:
    """Trend criteria: `average` must move in one direction `decision` times in `lookback` rows."""

    average: str = "MA20"
    lookback: int = 5
    decision: int = 3

    def __post_init__(self) -> None:
        object.__setattr__(self, "average", f"MA{parse_average_span(self.average)}")
        if not (isinstance(self.lookback, int) and isinstance(self.decision, int)):
            raise ValueError("lookback and decision must be whole numbers of days")
        if not 0 < self.decision <= self.lookback:
            raise ValueError("days must satisfy 0 < decision <= lookback")

    @property
    def span(self) -> int:
        return AVERAGE_SPANS[self.average]

    @property
    def column(self) -> str:
        return self.average.lower()


@dataclass(frozen=True)
class MonthRange:
    """Inclusive range of calendar months from `first` to `last`. Empty if reversed."""

    first: date
    last: date

    @property
    def bounds(self) -> tuple[str, str]:
        """The first and last month in the feed's request date format, yyyyMM01."""
        return f"{self.first:%Y%m}01", f"{self.last:%Y%m}01"


DEFAULT_TREND = TrendSettings()
