"""Exact numeric parsing and rounding.

Integer columns truncate toward zero and decimal columns round half-even to cents, always from
the original digits. Non-numeric text and values that overflow the target type return null.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from trendmill.functions.text import WHITE_SPACE, strip

_NUMBER = r"^[+-]?+(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_CENTS = r"^[+-]?+\d++(?:\.\d\d?+)?+\z"
_CENTS_WITH_COMMAS = r"^[+-]?+\d[\d,]*+(?:\.\d\d?+)?+\z"
_SMALL_INTEGER = r"^[+-]?\d{1,9}\z"


@dataclass(frozen=True)
class NumberFormat:
    """Parsing rules for a source's number format.

    Cleaning trims a cell, maps the leading characters of `marks` to `replacements` and removes the
    remaining marks. `common` matches cells that need no rounding and no cleaning beyond dropping
    commas. Nearly all cells take this fast path, a single cast. Cells are given as SQL expressions.
    """

    common: str
    marks: str = ""
    replacements: str = ""

    def read(self, cell: str, data_type: DataType) -> Column:
        """Parse the cell as a bigint or as a decimal with scale 2."""
        sql_type = data_type.simpleString()
        if isinstance(data_type, DecimalType):
            direct_template = "{}"
            rounding_template = "bround({}, 2)"
        else:
            direct_template = "substring_index({}, '.', 1)"
            rounding_template = "{}"
        return F.expr(f"""CASE WHEN {cell} RLIKE r'{self.common}'
                THEN try_cast({direct_template.format(f"replace({cell}, ',')")} AS {sql_type})
                ELSE transform(array({self._cleaned(cell)}), text -> CASE
                    WHEN text RLIKE r'{_CENTS}' THEN try_cast({direct_template.format("text")} AS {sql_type})
                    WHEN text RLIKE r'{_NUMBER}'
                        THEN try_cast({rounding_template.format(_bounded_decimal_sql("text"))} AS {sql_type})
                END)[0]
            END""")

    def overflows(self, cell: str, value: str) -> Column:
        """Check whether `value`, parsed from `cell`, is null because of numeric overflow."""
        return F.expr(f"{value} IS NULL AND {self._cleaned(cell)} RLIKE r'{_NUMBER}'")

    def number_text(self, cell: str) -> Column:
        """Return the cleaned cell if it is numeric, regardless of magnitude; otherwise null."""
        return F.expr(
            f"nullif(regexp_extract({self._cleaned(cell)}, r'{_NUMBER}', 0), '')"
        )

    def _cleaned(self, cell: str) -> str:
        return f"translate(btrim({cell}, '{WHITE_SPACE}'), '{self.marks}', '{self.replacements}')"


# The feed uses down arrows as minus signs. Up arrows, plus signs, commas and spaces are dropped.
FEED_FORMAT = NumberFormat(_CENTS_WITH_COMMAS, marks="▼▽▲△+, ", replacements="--")
GROUPED_FORMAT = NumberFormat(_CENTS_WITH_COMMAS, marks=",")
PLAIN_FORMAT = NumberFormat(_CENTS)


def _bounded_decimal_sql(number: str) -> str:
    """Build SQL for a scale-5 decimal that rounds, truncates and overflows like the numeric text.

    A direct cast would double-round long fractions (once before `bround`), and stalls on exponents
    like e-999999999. Instead, the decimal point is shifted in the text, clamped to the range that
    can affect any column type, and all digits after the fourth decimal place collapse into one
    sticky digit that records whether any of them was non-zero.
    """
    digits = rf"regexp_replace({number}, r'^[-+0.]+|\.|[eE].*', '')"
    scale = rf"length(regexp_extract({number}, r'\.(\d*)', 1))"
    exponent = (
        f"zeroifnull(double(nullif(regexp_extract({number}, '[eE](.*)', 1), '')))"
    )
    point_pos = f"int(least(greatest(length({digits}) - {scale} + {exponent}, -4), 21))"
    return f"""CAST(concat(
        if(startswith({number}, '-'), '-0.', '0.'),
        left({digits}, {point_pos} + 4),
        if(substr({digits}, {point_pos} + 5) RLIKE '[1-9]', '1e', '0e'),
        {point_pos}) AS DECIMAL(38, 5))"""


def parse_small_integer(text: Column | str) -> Column:
    """Parse an optionally signed integer of one to nine digits. Return null for any other text."""
    stripped = strip(text)
    return F.when(stripped.rlike(_SMALL_INTEGER), stripped).cast("int")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high]. Null input returns `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def to_cents(price: str) -> Column:
    """Convert a price to integer cents."""
    return F.expr(f"bigint(({price}) * 100)")


def from_cents(cents: str) -> Column:
    """Convert integer cents to a decimal price."""
    return F.expr(
        f"CAST(CAST(bigint({cents}) AS DECIMAL(10, 0)) * 0.01 AS DECIMAL(10, 2))"
    )


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative bigints, rounding the exact quotient half-even to a bigint."""
    quotient = F.call_function("div", dividend, divisor)
    should_round_up = 2 * (dividend % divisor) + quotient % 2 > divisor
    return quotient + should_round_up.cast("int")
