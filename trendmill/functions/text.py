"""Normalization of symbols and other manually entered strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmill.schemas import MAX_CODE_LENGTH

# The characters with Unicode's White_Space property. Spark's `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The suffix that quote services append to the exchange's symbols.
MARKET_SUFFIX = ".TW"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_or_empty(text: Column | str) -> Column:
    """Apply `strip` and replace null with an empty string."""
    return F.coalesce(strip(text), F.lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def remove_market_suffix(code: Column | str) -> Column:
    """Strip the code and remove every occurrence of the market suffix (case-sensitive)."""
    return F.replace(strip(code), F.lit(MARKET_SUFFIX), F.lit(""))


def is_storable_code(code: Column | str) -> Column:
    """Check that an already stripped code has a valid length for a table key. Never null."""
    return F.coalesce(F.length(code), F.lit(0)).between(1, MAX_CODE_LENGTH)
